"""Window summaries on stored events: whole-set and per-source aggregates,
tumbling and hopping windows, and alerts on tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregate import summarize
from eventide.operators.filters import window_events
from eventide.operators.fixed_windows import fixed_summary
from eventide.sources.tables import read_table

_EVENTS = "SELECT * FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL"

# DuckDB statements of the window summaries over the op_events table.
SUMMARIZE_ALL_SQL = f"""
SELECT CAST(sum(operation) AS BIGINT) AS sumOfOperations, min(event_ms) AS beginningTimestamp,
       max(event_ms) AS endTimestamp
FROM ({_EVENTS}) HAVING count(*) > 0
"""

SUMMARIZE_BY_SOURCE_SQL = f"""
SELECT source_id, CAST(sum(operation) AS BIGINT) AS sumOfOperations, min(event_ms) AS beginningTimestamp,
       max(event_ms) AS endTimestamp
FROM ({_EVENTS}) GROUP BY source_id
"""


def _fixed_sql(length: int, slide: int, by_source: bool) -> str:
    key = "source_id, " if by_source else ""
    copies = length // slide
    return f"""
SELECT {key}ws AS window_start, CAST(sum(operation) AS BIGINT) AS sumOfOperations,
       min(event_ms) AS beginningTimestamp, max(event_ms) AS endTimestamp
FROM (SELECT *, (event_ms // {slide}) * {slide} - k * {slide} AS ws
      FROM ({_EVENTS}) CROSS JOIN range({copies}) r(k))
GROUP BY {key}ws
"""


TUMBLING_SUMMARY_SQL = _fixed_sql(5000, 5000, False)
TUMBLING_SUMMARY_BY_SOURCE_SQL = _fixed_sql(60000, 60000, True)
HOPPING_SUMMARY_SQL = _fixed_sql(10000, 5000, False)
HOPPING_SUMMARY_BY_SOURCE_SQL = _fixed_sql(3600000, 900000, True)
TUMBLING_ALERTS_SQL = f"SELECT * FROM ({TUMBLING_SUMMARY_SQL}) WHERE sumOfOperations > 10"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_events(read_table(spark, tables_dir, "op_events"))


def summarize_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all positive operations with the first and last event time."""
    return summarize(_events(spark, tables_dir))


def summarize_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same aggregate per source."""
    return summarize(_events(spark, tables_dir), by=("source_id",))


def tumbling_summary(spark: SparkSession, tables_dir: str, length_ms: int = 5000) -> DataFrame:
    """Tumbling 5 s windows over all sources."""
    return fixed_summary(_events(spark, tables_dir), length_ms)


def tumbling_summary_by_source(spark: SparkSession, tables_dir: str, length_ms: int = 60_000) -> DataFrame:
    """Tumbling one-minute windows per source."""
    return fixed_summary(_events(spark, tables_dir), length_ms, by=("source_id",))


def hopping_summary(
    spark: SparkSession, tables_dir: str, length_ms: int = 10_000, slide_ms: int = 5000
) -> DataFrame:
    """Hopping windows of 10 s every 5 s over all sources."""
    return fixed_summary(_events(spark, tables_dir), length_ms, slide_ms)


def hopping_summary_by_source(
    spark: SparkSession, tables_dir: str, length_ms: int = 3_600_000, slide_ms: int = 900_000
) -> DataFrame:
    """Hopping one-hour windows every 15 minutes per source."""
    return fixed_summary(_events(spark, tables_dir), length_ms, slide_ms, by=("source_id",))


def tumbling_alerts(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Tumbling 5 s windows whose sum exceeds the threshold."""
    return tumbling_summary(spark, tables_dir).where(F.col("sumOfOperations") > threshold)
