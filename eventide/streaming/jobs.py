"""Live event-time jobs over op_events read as a stream.

Every job reads the landed files of ``op_events`` in ``tables_dir`` as a
stream with the explicit schema, keeps progress in a checkpoint under its run
folder, drops late events under the arrival-order rule with a 1 s lag, and
returns its final output once the available input is consumed and the still
open windows are flushed.  Calling a job again with the same ``root`` resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.schemas import OP_EVENTS
from eventide.session import run_folder
from eventide.sources.tables import stream_table
from eventide.streaming.engine import ArrivalOrderStream
from eventide.streaming.native import stock_trailing_summaries
from eventide.streaming.steps import FixedWindowStep, TrailingStep

EVENT_COLUMNS = ["event_id", "attempt", "source_id", "operation", "event_ms", "received_at"]

EVENT_SCHEMA = T.StructType([next(f for f in OP_EVENTS.fields if f.name == c) for c in EVENT_COLUMNS])

LATE_EVENT = T.StructType(EVENT_SCHEMA.fields + [T.StructField("watermark_ms", T.LongType())])


def event_stream(
    spark: SparkSession,
    root: str,
    step,
    lag_ms: int = 1000,
    per_row_watermark: bool = True,
    fresh: bool = False,
) -> ArrivalOrderStream:
    return ArrivalOrderStream(spark, root, step, EVENT_SCHEMA, lag_ms, per_row_watermark, fresh=fresh)


def _run(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    step,
    root: str | None,
    per_row_watermark: bool = True,
    max_files_per_trigger: int | None = None,
) -> ArrivalOrderStream:
    stream = event_stream(
        spark, root or run_folder(spark, job), step, per_row_watermark=per_row_watermark, fresh=root is None
    )
    stream.run(stream_table(spark, tables_dir, "op_events", max_files_per_trigger))
    return stream


def rolling_sum_alerts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The live flagship: trailing 5 s sums over 10 appended as JSON Lines;
    per-micro-batch stage counts are kept in the run's commit records."""
    step = TrailingStep(5000, threshold=10, output_format="json")
    return _run(spark, tables_dir, "rolling_sum_alerts_stream", step, root).output()


def rolling_sum_alerts_by_source_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The keyed live flagship: per-source trailing 5 s sums over 10 (lateness
    judged over all sources together)."""
    step = TrailingStep(5000, by=("source_id",), threshold=10, output_format="json")
    return _run(spark, tables_dir, "rolling_sum_alerts_by_source_stream", step, root).output()


def trailing_summary_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-event trailing 5 s summaries of on-time events, before any threshold."""
    step = TrailingStep(5000, keep=("event_id", "attempt"))
    return _run(spark, tables_dir, "trailing_summary_stream", step, root).output()


def tumbling_summary_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Closed tumbling 5 s windows of on-time events, each written once."""
    step = FixedWindowStep(5000)
    return _run(spark, tables_dir, "tumbling_summary_stream", step, root).output()


def hopping_summary_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Closed hopping windows of 10 s every 5 s of on-time events."""
    step = FixedWindowStep(10_000, 5000)
    return _run(spark, tables_dir, "hopping_summary_stream", step, root).output()


def hopping_summary_by_source_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Closed hopping one-hour windows every 15 minutes per source."""
    step = FixedWindowStep(3_600_000, 900_000, by=("source_id",))
    return _run(spark, tables_dir, "hopping_summary_by_source_stream", step, root).output()


def late_events_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The live flagship's side output: every event dropped as late, with the
    watermark it missed (appended to its own table per micro-batch)."""
    step = TrailingStep(5000, threshold=10, output_format="json")
    stream = _run(spark, tables_dir, "late_events_stream", step, root)
    return stream.late(LATE_EVENT).select(
        "event_id", "attempt", "source_id", "event_ms", "received_at", "watermark_ms"
    )


def micro_batch_alerts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The flagship as a stock Structured Streaming deployment runs it: Spark's
    own watermark (moved once per micro-batch) decides lateness and releases
    windows, and alerts are appended as JSON Lines by Spark's exactly-once file
    sink.  Windows still open when the input pauses stay open until later
    input moves the watermark (no flush)."""
    root = root or run_folder(spark, "micro_batch_alerts_stream")
    alerts = stock_trailing_summaries(stream_table(spark, tables_dir, "op_events"), 5000, 1000, threshold=10)
    query = (
        alerts.writeStream.format("json")
        .outputMode("append")
        .option("path", f"{root}/output")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.schema(alerts.schema).json(f"{root}/output")


# DuckDB statements of the final stream outputs over the op_events table:
# on-time events under the arrival-order rule, then the window.
_ONTIME = """
WITH ev AS (SELECT * FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL),
m AS (SELECT *, max(event_ms) OVER (ORDER BY received_at, event_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS prior_max FROM ev),
ot AS (SELECT * FROM m WHERE prior_max IS NULL OR event_ms >= prior_max - 1000)
"""

ROLLING_SUM_ALERTS_STREAM_SQL = _ONTIME + """
SELECT * FROM (SELECT CAST(sum(operation) OVER w AS BIGINT) AS sumOfOperations,
                      min(event_ms) OVER w AS beginningTimestamp, max(event_ms) OVER w AS endTimestamp
               FROM ot WINDOW w AS (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW))
WHERE sumOfOperations > 10
"""

ROLLING_SUM_ALERTS_BY_SOURCE_STREAM_SQL = _ONTIME + """
SELECT * FROM (SELECT source_id, CAST(sum(operation) OVER w AS BIGINT) AS sumOfOperations,
                      min(event_ms) OVER w AS beginningTimestamp, max(event_ms) OVER w AS endTimestamp
               FROM ot WINDOW w AS (PARTITION BY source_id ORDER BY event_ms
                                    RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW))
WHERE sumOfOperations > 10
"""

TRAILING_SUMMARY_STREAM_SQL = _ONTIME + """
SELECT event_id, attempt, CAST(sum(operation) OVER w AS BIGINT) AS sumOfOperations,
       min(event_ms) OVER w AS beginningTimestamp, max(event_ms) OVER w AS endTimestamp
FROM ot WINDOW w AS (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def _fixed_stream_sql(length: int, slide: int, by_source: bool) -> str:
    key = "source_id, " if by_source else ""
    return _ONTIME + f"""
SELECT {key}ws AS window_start, CAST(sum(operation) AS BIGINT) AS sumOfOperations,
       min(event_ms) AS beginningTimestamp, max(event_ms) AS endTimestamp
FROM (SELECT *, (event_ms // {slide}) * {slide} - k * {slide} AS ws FROM ot CROSS JOIN range({length // slide}) r(k))
GROUP BY {key}ws
"""


TUMBLING_SUMMARY_STREAM_SQL = _fixed_stream_sql(5000, 5000, False)
HOPPING_SUMMARY_STREAM_SQL = _fixed_stream_sql(10000, 5000, False)
HOPPING_SUMMARY_BY_SOURCE_STREAM_SQL = _fixed_stream_sql(3600000, 900000, True)

LATE_EVENTS_STREAM_SQL = """
WITH ev AS (SELECT * FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL),
m AS (SELECT *, max(event_ms) OVER (ORDER BY received_at, event_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS prior_max FROM ev)
SELECT event_id, attempt, source_id, event_ms, received_at, prior_max - 1000 AS watermark_ms
FROM m WHERE event_ms < prior_max - 1000
"""
