"""Delivery and validation jobs on op_events: quarantine, de-duplication of
redeliveries, delivery-cost reports, event-time stamping and arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import delay_ms, epoch_ms_to_timestamp, floor_to
from eventide.operators.filters import keep_positive
from eventide.sources.tables import read_table

# DuckDB statements of the delivery reports over the op_events table.
KEEP_POSITIVE_SQL = "SELECT * FROM op_events WHERE operation > 0"

QUARANTINE_OPERATIONS_SQL = """
SELECT event_id, source_id, attempt, received_at,
       CASE WHEN operation IS NULL AND event_ms IS NULL THEN 'both'
            WHEN operation IS NULL THEN 'operation' ELSE 'event_ms' END AS reason
FROM op_events WHERE operation IS NULL OR event_ms IS NULL
"""

DEDUPE_DELIVERIES_SQL = """
SELECT event_id, max(source_id) AS source_id, max(operation) AS operation, max(event_ms) AS event_ms,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*)::BIGINT AS deliveries, max(attempt) AS max_attempt
FROM op_events GROUP BY event_id
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT source_id, count(*)::BIGINT AS row_count, count(DISTINCT event_id)::BIGINT AS events,
       count(DISTINCT event_id) FILTER (WHERE attempt > 1)::BIGINT AS redelivered_events,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM op_events d WHERE d.source_id = o.source_id)))::BIGINT
         AS repeated_rows
FROM op_events o GROUP BY source_id
"""

EVENT_TIME_STAMPING_SQL = """
SELECT event_id, attempt, make_timestamptz(event_ms * 1000) AS event_time,
       (epoch_us(received_at) - event_ms * 1000) // 1000 AS delay_ms
FROM op_events WHERE event_ms IS NOT NULL
"""

ARRIVAL_DELAY_BY_SOURCE_SQL = """
WITH d AS (SELECT source_id, floor((epoch_us(received_at) - event_ms * 1000) / 1000)::BIGINT AS delay_ms
           FROM op_events WHERE event_ms IS NOT NULL)
SELECT source_id, count(*)::BIGINT AS timed_rows, max(delay_ms) AS max_delay_ms,
       count(*) FILTER (WHERE delay_ms > 1000)::BIGINT AS delayed_rows
FROM d GROUP BY source_id
"""


def _ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "op_events")


def keep_positive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """op_events rows with a positive operation, all columns unchanged."""
    return keep_positive(_ops(spark, tables_dir))


def quarantine_rows(ops: DataFrame) -> DataFrame:
    """Rows that cannot be windowed, with which field is missing."""
    op_null, ms_null = F.col("operation").isNull(), F.col("event_ms").isNull()
    reason = F.when(op_null & ms_null, "both").when(op_null, "operation").otherwise("event_ms")
    return ops.where(op_null | ms_null).select(
        "event_id", "source_id", "attempt", "received_at", reason.alias("reason")
    )


def quarantine_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every op_events row whose operation or event time is null."""
    return quarantine_rows(_ops(spark, tables_dir))


def collapse_deliveries(ops: DataFrame) -> DataFrame:
    """One row per event_id with its values and delivery counts.

    All rows of an event carry the same values, so ``max`` picks them (a null
    stays null).  The aggregate is partial on the map side: a burst of copies
    of one event costs one combined row per task before the shuffle.
    """
    return ops.groupBy("event_id").agg(
        F.max("source_id").alias("source_id"),
        F.max("operation").alias("operation"),
        F.max("event_ms").alias("event_ms"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("attempt").alias("max_attempt"),
    )


def dedupe_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries and repeated landings collapsed to one row per event."""
    return collapse_deliveries(_ops(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, distinct events, redelivered events and identical copies.

    Three reducing aggregates: identical rows (all six columns, nulls equal),
    then events, then sources.  Each is partial on the map side, so a hot
    source or a burst of copies never reaches one task as raw rows.
    """
    ops = _ops(spark, tables_dir)
    distinct_rows = ops.groupBy(*ops.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_event = distinct_rows.groupBy("source_id", "event_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.coalesce(F.col("attempt") > 1, F.lit(False)).cast("int")).alias("redelivered"),
    )
    return per_event.groupBy("source_id").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("events"),
        F.sum("redelivered").cast("bigint").alias("redelivered_events"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def event_time_stamping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed tuple with its event time as an instant and its arrival delay."""
    ops = _ops(spark, tables_dir).where(F.col("event_ms").isNotNull())
    return ops.select(
        "event_id",
        "attempt",
        epoch_ms_to_timestamp("event_ms").alias("event_time"),
        delay_ms("received_at", "event_ms").alias("delay_ms"),
    )


def arrival_delay_by_source(spark: SparkSession, tables_dir: str, lag_ms: int = 1000) -> DataFrame:
    """Per source: timed rows, worst arrival delay, rows delayed beyond the lag."""
    ops = _ops(spark, tables_dir).where(F.col("event_ms").isNotNull())
    delayed = ops.select("source_id", delay_ms("received_at", "event_ms").alias("d"))
    return delayed.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.max("d").alias("max_delay_ms"),
        F.count(F.when(F.col("d") > lag_ms, 1)).alias("delayed_rows"),
    )


def active_sources_per_hour_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sources per event-time hour (HyperLogLog++,
    relative standard deviation ``rsd``; 0.01 keeps estimates well within 5%)."""
    ops = _ops(spark, tables_dir).where(F.col("event_ms").isNotNull())
    return ops.groupBy(floor_to("event_ms", 3_600_000).alias("hour_start")).agg(
        F.approx_count_distinct("source_id", rsd).alias("active_sources")
    )


# DuckDB statement of the silent gaps per source over the op_events table.
SOURCE_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT source_id, event_ms FROM op_events WHERE event_ms IS NOT NULL),
l AS (SELECT source_id, event_ms, lag(event_ms) OVER (PARTITION BY source_id ORDER BY event_ms) AS prev FROM d)
SELECT source_id, prev AS gap_start_ms, event_ms AS gap_end_ms, event_ms - prev AS gap_ms
FROM l WHERE event_ms - prev > 60000
"""


def source_gap_report(spark: SparkSession, tables_dir: str, min_gap_ms: int = 60_000) -> DataFrame:
    """Silent periods of each source: consecutive event times (of any tuple,
    whatever its value) more than ``min_gap_ms`` apart -- restarts, outages or
    lost deliveries of a producer that normally emits about once a second.

    Copies collapse to one row per (source, ms) map-side; the previous event
    time is found within (source, hour) groups, and the first row of a group
    takes the last time of the source's latest earlier hour from a small
    per-(source, hour) table, so a busy source is never one task.
    """
    times = _ops(spark, tables_dir).where(F.col("event_ms").isNotNull()).select("source_id", "event_ms").distinct()
    times = times.withColumn("_hour", floor_to("event_ms", 3_600_000))
    in_hour = Window.partitionBy("source_id", "_hour").orderBy("event_ms")
    stepped = times.withColumn("_prev", F.lag("event_ms").over(in_hour))
    last_of_hour = times.groupBy("source_id", "_hour").agg(F.max("event_ms").alias("_last"))
    earlier = Window.partitionBy("source_id").orderBy("_hour")
    carried = last_of_hour.select("source_id", "_hour", F.lag("_last").over(earlier).alias("_carry"))
    joined = stepped.join(carried, on=["source_id", "_hour"], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gaps = joined.where(F.col("event_ms") - prev > min_gap_ms)
    return gaps.select(
        "source_id",
        prev.alias("gap_start_ms"),
        F.col("event_ms").alias("gap_end_ms"),
        (F.col("event_ms") - prev).alias("gap_ms"),
    )
