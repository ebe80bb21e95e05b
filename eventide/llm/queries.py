"""The operations of this package over the landed tables, with production settings.

Each function takes the session and the folder that holds the tables, reads
its whole table, and returns the full result.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    benchmark_leaks,
    context_mixing,
    jaccard_join,
    language_id,
    license_scan,
    main_text,
    nearest_vectors,
    phrases,
    piece_codec,
    quality_lines,
    repeated_passages,
    vector_codes,
    vector_groups,
)
from eventide.llm.components import saved

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_model(folder: str | None = None) -> str:
    """The tokenizer's model file, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of
    the text that they decode to."""
    ids = read(spark, tables_dir, "documents").select("doc_id", piece_codec.encode_pieces(spark, "text", piece_model()).alias("ids"))
    decoded = piece_codec.decode_pieces(spark, "ids", piece_model())
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out of training."""
    documents = read(spark, tables_dir, "documents")
    model = language_id.train(documents.where(fold(3) != 1))
    found = documents.select("doc_id", (fold(3) == 1).alias("held_out"), language_id.identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a third of them is held out of training."""
    documents = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(fold(3) != 1).select("doc_id", "quality").dropna()
    # Few enough labels to broadcast, so that no text is shuffled to meet its label.
    share = quality_lines.SAMPLE_TEXTS / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = quality_lines.train(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    scored = documents.select("doc_id", (fold(3) == 1).alias("held_out"), quality_lines.quality(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states, with its closest line for each."""
    found = license_scan.find_notices(spark, read(spark, tables_dir, "documents"))
    return found.groupBy("doc_id", "license").agg(F.count("*").alias("n_lines"), F.max("dice").alias("dice"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined to those that share nine tenths of their word triples."""
    return jaccard_join.similar_documents(read(spark, tables_dir, "documents"), size=3, percent=90)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that lie in strings of 200 bytes found elsewhere too."""
    cut = repeated_passages.remove_repeats(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole or in rearranged pieces."""
    return benchmark_leaks.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    found = main_text.main_text(read(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product."""
    return nearest_vectors.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document; a seventh of them is held out of training."""
    scored = context_mixing.score_texts(read(spark, tables_dir, "documents"), training=fold(7) != 2)
    return scored.withColumn("held_out", fold(7) == 2)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that bind most strongly in each language."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector in 16 bytes, with what that costs it and all vectors of its label."""
    vectors = read(spark, tables_dir, "embeddings")
    books = vector_codes.train(vectors)
    coded = saved(vectors.select("vec_id", "label", vector_codes.encode(books).alias("found")).where("found is not null").select("vec_id", "label", "found.*"))
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with a cosine of nine tenths or more to others, and which one stands for them."""
    return vector_groups.similar_vectors(read(spark, tables_dir, "embeddings"))
