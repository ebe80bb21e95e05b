"""From landed documents to token ids for training, in five stages.

Every stage takes all that the one before it kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import benchmark_leaks, jaccard_join, language_id, piece_codec, repeated_passages
from eventide.llm.components import saved
from eventide.llm.membership import perhaps_in, without
from eventide.llm.queries import piece_model, read
from eventide.session import run_folder

#: Texts that take more bits per byte in their likeliest language are in none of them.
MOST_BITS = 7.0


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, an integer that only rows equal in id and text
    share.  It is the id, unless ids repeat in the table."""
    ids_repeat = not docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text") if ids_repeat else F.col("doc_id").cast("long"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those that no known language explains."""
    found = language_id.identify(language_id.train(docs), "text")
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & (found["bits_per_byte"] <= MOST_BITS))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their runs of five words, keep the
    one with the smallest id, and one row of it if it was delivered repeatedly."""
    keyed = with_row_keys(docs)
    found = jaccard_join.similar_documents(keyed, key="row_key", size=5, percent=80).select("row_key", "component_id").distinct()
    rows = saved(found.join(keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")), "row_key"))
    kept = rows.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    gone = saved(rows.join(kept, "row_key", "left_anti").select("row_key"))
    # Only rows that go or stand there repeatedly are shuffled.
    open_rows = perhaps_in(gone.union(rows.where("n_rows > 1").select("row_key")), "row_key", F.col("row_key"))
    left = keyed.where(open_rows).dropDuplicates(["row_key"]).join(gone, "row_key", "left_anti")
    return keyed.where(~open_rows).unionByName(left).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that stand elsewhere too, and drop
    documents of which nothing is left.  Where a cut falls inside a character, its
    other bytes go too, and so do replacement characters (U+FFFD) in that text."""
    cut = repeated_passages.remove_repeats(with_row_keys(docs), key="row_key")
    kept = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    left = cut.select("n_removed", text.alias("text"), "row.*").where("n_removed = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    keyed = with_row_keys(docs)
    return without(keyed, benchmark_leaks.find_leaks(keyed, read(spark, sf_dir, "benchmark"), key="row_key"), "row_key").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text.

    The ids are kept in between: encoding and decoding at once would take two Python
    workers a task, each with its own batches of texts."""
    encoded = saved(docs.select("doc_id", "lang", "source", "text", piece_codec.encode_pieces(spark, "text", piece_model()).alias("ids")))
    exact = piece_codec.decode_pieces(spark, "ids", piece_model()) == F.col("text")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept in the shared folder."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
