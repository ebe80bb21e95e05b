"""Lateness reports on stored events under the arrival-order rule.

See :mod:`eventide.operators.lateness` for the rule and its parallel plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.filters import window_events
from eventide.operators.lateness import mark_late, with_prior_max
from eventide.sources.tables import read_table

LAG_MS = 1000

_PRIOR = """
WITH ev AS (SELECT * FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL),
m AS (SELECT *, max(event_ms) OVER (ORDER BY received_at, event_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS prior_max FROM ev)
"""

# DuckDB statements of the lateness reports over the op_events table.
DROP_LATE_ROWS_SQL = _PRIOR + """
SELECT event_id, source_id, operation, event_ms, received_at, attempt FROM m
WHERE prior_max IS NULL OR event_ms >= prior_max - 1000
"""

LATE_ROWS_REPORT_SQL = _PRIOR + """
SELECT event_id, attempt, source_id, event_ms, received_at, prior_max - 1000 AS watermark_ms,
       prior_max - 1000 - event_ms AS behind_ms
FROM m WHERE event_ms < prior_max - 1000
"""

LATE_ROWS_BY_SOURCE_SQL = _PRIOR + """
SELECT source_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_ms < prior_max - 1000)::BIGINT AS late_events,
       max(prior_max - 1000 - event_ms) FILTER (WHERE event_ms < prior_max - 1000) AS max_behind_ms
FROM m GROUP BY source_id
"""

LAG_SWEEP_SQL = _PRIOR + """
SELECT l.lag_ms::BIGINT AS lag_ms, count(m.event_ms)::BIGINT AS late_events
FROM (VALUES (0), (1000), (5000), (60000), (3600000)) l(lag_ms)
LEFT JOIN m ON m.event_ms < m.prior_max - l.lag_ms GROUP BY l.lag_ms
"""

_OUTPUT = ["event_id", "source_id", "operation", "event_ms", "received_at", "attempt"]


def _marked(spark: SparkSession, tables_dir: str, lag_ms: int = LAG_MS) -> DataFrame:
    return mark_late(window_events(read_table(spark, tables_dir, "op_events")), lag_ms)


def drop_late_rows(spark: SparkSession, tables_dir: str, lag_ms: int = LAG_MS) -> DataFrame:
    """The positive events that were on time in arrival order, unchanged."""
    return _marked(spark, tables_dir, lag_ms).where(~F.col("is_late")).select(*_OUTPUT)


def late_rows_report(spark: SparkSession, tables_dir: str, lag_ms: int = LAG_MS) -> DataFrame:
    """Every late event with the watermark it missed and by how much."""
    late = _marked(spark, tables_dir, lag_ms).where(F.col("is_late"))
    return late.select(
        "event_id",
        "attempt",
        "source_id",
        "event_ms",
        "received_at",
        "watermark_ms",
        (F.col("watermark_ms") - F.col("event_ms")).alias("behind_ms"),
    )


def late_rows_by_source(spark: SparkSession, tables_dir: str, lag_ms: int = LAG_MS) -> DataFrame:
    """Per source: events, late events, and the worst lateness."""
    marked = _marked(spark, tables_dir, lag_ms)
    return marked.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_events"),
        F.max(F.when(F.col("is_late"), F.col("watermark_ms") - F.col("event_ms"))).alias("max_behind_ms"),
    )


def lag_sweep(
    spark: SparkSession,
    tables_dir: str,
    lags_ms: tuple[int, ...] = (0, 1000, 5000, 60000, 3600000),
) -> DataFrame:
    """Late-event counts for each candidate lag from one arrival-order scan
    (the prior maximum does not depend on the lag)."""
    scanned = with_prior_max(window_events(read_table(spark, tables_dir, "op_events")))
    counts = scanned.agg(
        *[
            F.count(F.when(F.col("event_ms") < F.col("prior_max_ms") - F.lit(lag), 1)).alias(f"l{lag}")
            for lag in lags_ms
        ]
    )
    rows = F.array(
        *[F.struct(F.lit(lag).cast("bigint").alias("lag_ms"), F.col(f"l{lag}").cast("bigint").alias("late_events")) for lag in lags_ms]
    )
    return counts.select(F.inline(rows))
