"""Jobs over landed JSON tuple text (raw_tuples): typed parsing, quarantine
with the first rejection reason, daily quality counts, and the flagship
alerts end to end from text."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import day_of_instant
from eventide.functions.json_tuples import STATUS_OK, VALUE_FIELD, member_types_col, read_tuple_col, repaired_tuple_col
from eventide.operators.trailing import trailing_event_summaries
from eventide.schemas import SUMMARY
from eventide.session import run_folder
from eventide.sinks.files import read_json_lines, write_json_lines, write_table
from eventide.sources.tables import read_table


def classify(raw: DataFrame) -> DataFrame:
    """Add ``status`` (``ok`` or the first rejection reason of the line) and, for valid
    lines, the typed ``value`` and ``event_ms``."""
    return raw.withColumn("_read", read_tuple_col()).select("*", "_read.*").drop("_read")


def typed_tuples(classified: DataFrame) -> DataFrame:
    """Valid lines as typed tuples."""
    return classified.where(F.col("status") == STATUS_OK).select("line_id", "topic", "value", "event_ms", "received_at")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines with their reason and the body unchanged."""
    bad = classified.where(F.col("status") != STATUS_OK)
    return bad.select("line_id", "topic", F.col("status").alias("reason"), "received_at", "body")


def parse_raw_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are valid tuples for their topic, typed."""
    return typed_tuples(classify(read_table(spark, tables_dir, "raw_tuples")))


def quarantine_raw_tuples(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every invalid landed line with its reason to a quarantine table."""
    bad = rejected_lines(classify(read_table(spark, tables_dir, "raw_tuples")))
    out = output_dir or run_folder(spark, "quarantine_raw_tuples")
    write_table(bad, out)
    return spark.read.parquet(out)


def repair_quarantined_tuples(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tuples recovered from landed lines that were rejected for their form alone.

    Repaired tuples are written to ``repaired``; the other rejected lines stay in
    ``quarantine``, with their reason.
    """
    out = output_dir or run_folder(spark, "repair_quarantined_tuples")
    judged = classify(read_table(spark, tables_dir, "raw_tuples")).where(F.col("status") != STATUS_OK)
    judged = judged.drop("value", "event_ms").withColumn("repaired", repaired_tuple_col()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(judged.where("repaired is not null").select("line_id", "topic", "repaired.*", "received_at"), f"{out}/repaired")
        write_table(rejected_lines(judged.where("repaired is null")), f"{out}/quarantine")
    finally:
        judged.unpersist()
    return spark.read.parquet(f"{out}/repaired")


def raw_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per UTC arrival day, topic and status (``ok`` or the reason)."""
    classified = classify(read_table(spark, tables_dir, "raw_tuples"))
    return classified.groupBy(day_of_instant("received_at").alias("day"), "topic", "status").agg(
        F.count(F.lit(1)).alias("lines")
    )


def raw_tuples_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of landed lines rejected per producer; lines of unknown senders
    count under a null ``source_id``.  Lines are judged in the scan, so no text
    is shuffled."""
    judged = classify(read_table(spark, tables_dir, "raw_tuples")).select(
        "line_id", (F.col("status") != STATUS_OK).cast("long").alias("bad")
    )
    sent = judged.join(read_table(spark, tables_dir, "raw_senders"), "line_id", "left")
    counts = sent.groupBy("source_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("bad").alias("rejected"))
    return counts.withColumn("rejected_share", F.col("rejected") / F.col("lines"))


def raw_rolling_sum_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Flagship alerts from landed text: valid ``operations`` lines become
    events, invalid lines go to quarantine, alerts are written as JSON Lines.

    ``mode="overwrite"`` replaces earlier output in ``output_dir``.  The classified lines are persisted once so the Python check runs once for
    both outputs.
    """
    out = output_dir or run_folder(spark, "raw_rolling_sum_alerts")
    raw = read_table(spark, tables_dir, "raw_tuples").where(F.col("topic") == "operations")
    classified = classify(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(rejected_lines(classified), f"{out}/quarantine", mode=mode)
        events = typed_tuples(classified).where(F.col("value") > 0).select(
            F.col("value").alias("operation"), "event_ms"
        )
        write_json_lines(trailing_event_summaries(events, 5000, threshold=10), f"{out}/alerts", mode=mode)
    finally:
        classified.unpersist()
    return read_json_lines(spark, f"{out}/alerts", SUMMARY)


__all__ = [
    "VALUE_FIELD",
    "classify",
    "typed_tuples",
    "rejected_lines",
    "parse_raw_tuples",
    "quarantine_raw_tuples",
    "repair_quarantined_tuples",
    "raw_quality_daily",
    "raw_tuples_quality_by_source",
    "raw_rolling_sum_alerts",
]


def raw_tuples_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which members landed JSON objects hold, with which types of values, on how many
    lines, and when each first and last arrived.  A new row, or one that ends, shows that a
    producer changed its format; lines invalid for their topic count too."""
    lines = read_table(spark, tables_dir, "raw_tuples").select("topic", "received_at", member_types_col().alias("found"))
    return lines.select("topic", "received_at", F.inline("found")).groupBy("topic", "member", "type").agg(
        F.count("*").alias("lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
