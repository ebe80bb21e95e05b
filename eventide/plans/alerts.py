"""Rolling-sum alerts: the flagship job and its variants on stored events.

For each positive operation event at ``t`` the trailing window holds every
event with event time in ``[t - 4999, t]``; a window whose exact 64-bit sum
exceeds the threshold (10) is an alert, written as one JSON object per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import MS_PER_DAY, floor_div, floor_to
from eventide.functions.summary_json import summary_json
from eventide.operators.filters import project, window_events
from eventide.operators.top_source import top_of_windows
from eventide.operators.trailing import (
    millisecond_totals,
    repeat_by_count,
    trailing_event_summaries,
    trailing_summary,
    trailing_totals,
)
from eventide.schemas import SUMMARY, SUMMARY_BY_SOURCE, SUMMARY_COLUMNS
from eventide.session import run_folder
from eventide.sinks.files import read_json_lines, write_json_lines
from eventide.sources.tables import read_table

WINDOW_MS = 5000
THRESHOLD = 10
LONG_WINDOW_MS = 3_600_000

# DuckDB statement of the flagship result over the op_events table.
ROLLING_SUM_ALERTS_SQL = """
WITH ev AS (SELECT operation, event_ms FROM op_events
            WHERE operation > 0 AND event_ms IS NOT NULL),
w AS (SELECT CAST(sum(operation) OVER win AS BIGINT) AS sumOfOperations,
             min(event_ms) OVER win AS beginningTimestamp,
             max(event_ms) OVER win AS endTimestamp
      FROM ev WINDOW win AS (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE sumOfOperations > 10
"""

ROLLING_SUM_ALERTS_BY_SOURCE_SQL = """
WITH ev AS (SELECT source_id, operation, event_ms FROM op_events
            WHERE operation > 0 AND event_ms IS NOT NULL),
w AS (SELECT source_id, CAST(sum(operation) OVER win AS BIGINT) AS sumOfOperations,
             min(event_ms) OVER win AS beginningTimestamp,
             max(event_ms) OVER win AS endTimestamp
      FROM ev WINDOW win AS (PARTITION BY source_id ORDER BY event_ms
                             RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE sumOfOperations > 10
"""

ROLLING_SUM_ALERTS_ONCE_SQL = """
WITH ev AS (SELECT event_id, any_value(operation) AS operation, any_value(event_ms) AS event_ms
            FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL GROUP BY event_id),
w AS (SELECT event_id, CAST(sum(operation) OVER win AS BIGINT) AS sumOfOperations,
             min(event_ms) OVER win AS beginningTimestamp,
             max(event_ms) OVER win AS endTimestamp
      FROM ev WINDOW win AS (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE sumOfOperations > 10
"""

TRAILING_SUMMARY_SQL = """
SELECT event_id, attempt, CAST(sum(operation) OVER win AS BIGINT) AS sumOfOperations,
       min(event_ms) OVER win AS beginningTimestamp, max(event_ms) OVER win AS endTimestamp
FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL
WINDOW win AS (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""

TRAILING_SUMMARY_BY_SOURCE_SQL = """
SELECT event_id, attempt, source_id, CAST(sum(operation) OVER win AS BIGINT) AS sumOfOperations,
       min(event_ms) OVER win AS beginningTimestamp, max(event_ms) OVER win AS endTimestamp
FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL
WINDOW win AS (PARTITION BY source_id ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""

TRAILING_SUMMARY_1H_BY_SOURCE_SQL = """
SELECT event_id, attempt, source_id, CAST(sum(operation) OVER win AS BIGINT) AS sumOfOperations,
       min(event_ms) OVER win AS beginningTimestamp, max(event_ms) OVER win AS endTimestamp
FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL
WINDOW win AS (PARTITION BY source_id ORDER BY event_ms RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
"""

ALERT_JSON_LINES_SQL = """
SELECT '{"sumOfOperations":' || sumOfOperations || ',"beginningTimestamp":' || beginningTimestamp
       || ',"endTimestamp":' || endTimestamp || '}' AS json
FROM (""" + ROLLING_SUM_ALERTS_SQL + """)
"""

THRESHOLD_SWEEP_SQL = """
WITH ev AS (SELECT operation, event_ms FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL),
w AS (SELECT sum(operation) OVER (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW) AS s FROM ev)
SELECT t.threshold::BIGINT AS threshold, count(s)::BIGINT AS windows
FROM (VALUES (10), (100), (1000), (10000), (100000)) t(threshold) LEFT JOIN w ON w.s > t.threshold
GROUP BY t.threshold
"""

ALERTS_PER_SOURCE_HOURLY_SQL = """
SELECT source_id, (endTimestamp // 3600000) * 3600000 AS hour_start, count(*)::BIGINT AS alerts
FROM (""" + ROLLING_SUM_ALERTS_BY_SOURCE_SQL + """) GROUP BY 1, 2
"""

ROLLING_SUM_ALERTS_BACKFILL_DAY_SQL = """
SELECT * FROM (""" + ROLLING_SUM_ALERTS_SQL + """)
WHERE endTimestamp >= 1772668800000 AND endTimestamp < 1772755200000
"""

STAGE_COUNTS_SQL = """
WITH ev AS (SELECT operation, event_ms FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL),
w AS (SELECT sum(operation) OVER (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW) AS s FROM ev)
SELECT 'read' AS stage, (SELECT count(*) FROM op_events)::BIGINT AS row_count
UNION ALL SELECT 'valid', (SELECT count(*) FROM op_events WHERE operation IS NOT NULL AND event_ms IS NOT NULL)::BIGINT
UNION ALL SELECT 'events', (SELECT count(*) FROM ev)::BIGINT
UNION ALL SELECT 'windows', (SELECT count(*) FROM w)::BIGINT
UNION ALL SELECT 'alerts', (SELECT count(*) FROM w WHERE s > 10)::BIGINT
"""

ALERT_TOP_SOURCE_SQL = """
WITH ev AS (SELECT source_id, operation, event_ms FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL),
alerts AS (SELECT DISTINCT * FROM (""" + ROLLING_SUM_ALERTS_SQL + """)),
shares AS (SELECT endTimestamp, source_id, sum(operation)::BIGINT AS own_sum
           FROM alerts JOIN ev ON event_ms BETWEEN endTimestamp - 4999 AND endTimestamp GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY endTimestamp ORDER BY own_sum DESC, source_id) AS place,
                  count(*) OVER (PARTITION BY endTimestamp) AS sources FROM shares)
SELECT endTimestamp, beginningTimestamp, sumOfOperations, sources, source_id AS top_source_id, own_sum AS top_sum
FROM alerts JOIN ranked USING (endTimestamp) WHERE place = 1
"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_events(read_table(spark, tables_dir, "op_events"))


def rolling_sum_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    mode: str = "errorifexists",
    length_ms: int = WINDOW_MS,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """The flagship job: trailing-window alerts over all sources, written as
    JSON Lines to ``output_dir`` (a fresh run folder by default) and returned
    as read back from the written files."""
    alerts = trailing_event_summaries(_events(spark, tables_dir), length_ms, threshold=threshold)
    out = output_dir or run_folder(spark, "rolling_sum_alerts")
    write_json_lines(alerts, out, mode=mode)
    return read_json_lines(spark, out, SUMMARY)


def rolling_sum_alerts_by_source(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    mode: str = "errorifexists",
    length_ms: int = WINDOW_MS,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Alerts over each source's own events; one JSON line per alert with
    ``source_id`` first."""
    alerts = trailing_event_summaries(
        _events(spark, tables_dir), length_ms, by=("source_id",), threshold=threshold
    )
    out = output_dir or run_folder(spark, "rolling_sum_alerts_by_source")
    write_json_lines(alerts, out, mode=mode)
    return read_json_lines(spark, out, SUMMARY_BY_SOURCE)


def rolling_sum_alerts_once(
    spark: SparkSession,
    tables_dir: str,
    length_ms: int = WINDOW_MS,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Alerts where each event_id counts once, however often it was delivered.

    Redeliveries and repeated landings carry the same values, so one row per
    event_id is kept (a grouped aggregate; copies combine map-side).
    """
    events = _events(spark, tables_dir).groupBy("event_id").agg(
        F.max("operation").alias("operation"), F.max("event_ms").alias("event_ms")
    )
    summary = trailing_summary(events, length_ms, keep=("event_id",))
    return summary.where(F.col("sumOfOperations") > threshold)


def alert_top_source(
    spark: SparkSession, tables_dir: str, length_ms: int = WINDOW_MS, threshold: int = THRESHOLD
) -> DataFrame:
    """Each distinct alert with the number of sources behind it and the one that
    contributed most, so that whoever gets the alert knows where to look."""
    events = _events(spark, tables_dir)
    alerts = trailing_totals(millisecond_totals(events), length_ms).where(F.col("sumOfOperations") > threshold)
    named = top_of_windows(alerts.select("endTimestamp", "beginningTimestamp", "sumOfOperations"), events, length_ms)
    return named.select(
        "endTimestamp", "beginningTimestamp", "sumOfOperations",
        F.col("keys").alias("sources"), F.col("top_key").alias("top_source_id"), "top_sum",
    )


def trailing_summary_all(spark: SparkSession, tables_dir: str, length_ms: int = WINDOW_MS) -> DataFrame:
    """Every positive event with its trailing 5 s summary over all sources."""
    return trailing_summary(_events(spark, tables_dir), length_ms, keep=("event_id", "attempt"))


def trailing_summary_by_source(
    spark: SparkSession, tables_dir: str, length_ms: int = WINDOW_MS
) -> DataFrame:
    """Every positive event with the trailing summary of its own source."""
    return trailing_summary(
        _events(spark, tables_dir), length_ms, by=("source_id",), keep=("event_id", "attempt", "source_id")
    )


def trailing_summary_1h_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-window setting: trailing one hour within each source."""
    return trailing_summary_by_source(spark, tables_dir, LONG_WINDOW_MS)


def alert_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flagship alert as the exact JSON line the job writes."""
    alerts = trailing_event_summaries(_events(spark, tables_dir), WINDOW_MS, threshold=THRESHOLD)
    return alerts.select(summary_json().alias("json"))


def threshold_sweep(
    spark: SparkSession,
    tables_dir: str,
    thresholds: tuple[int, ...] = (10, 100, 1000, 10000, 100000),
) -> DataFrame:
    """How many trailing windows exceed each candidate threshold (one pass)."""
    totals = trailing_totals(millisecond_totals(_events(spark, tables_dir)), WINDOW_MS)
    counts = totals.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("sumOfOperations") > t, F.col("events"))), F.lit(0)).alias(f"t{t}")
            for t in thresholds
        ]
    )
    rows = F.array(*[F.struct(F.lit(t).cast("bigint").alias("threshold"), F.col(f"t{t}").cast("bigint").alias("windows")) for t in thresholds])
    return counts.select(F.inline(rows))


def window_sum_quantiles(
    spark: SparkSession,
    tables_dir: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of per-source trailing 5 s sums (one per event)."""
    totals = trailing_totals(millisecond_totals(_events(spark, tables_dir), by=("source_id",)), WINDOW_MS, by=("source_id",))
    sums = repeat_by_count(totals).select("sumOfOperations")
    approx = sums.agg(F.percentile_approx("sumOfOperations", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return approx.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("sum_value")))).select(
        F.col("quantile").cast("double"), F.col("sum_value").cast("bigint")
    )


def alerts_per_source_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count of per-source alerts (by the alert's own event time)."""
    totals = trailing_totals(millisecond_totals(_events(spark, tables_dir), by=("source_id",)), WINDOW_MS, by=("source_id",))
    alerts = totals.where(F.col("sumOfOperations") > THRESHOLD)
    return alerts.groupBy("source_id", floor_to("endTimestamp", 3_600_000).alias("hour_start")).agg(
        F.sum("events").cast("bigint").alias("alerts")
    )


def rolling_sum_alerts_backfill_day(
    spark: SparkSession,
    tables_dir: str,
    day: str = "2026-03-05",
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Recompute one UTC day of flagship alerts into ``output_dir``'s
    ``alert_day=<day>`` partition, leaving every other day untouched.

    Only events from ``[day start - 4999 ms, day end)`` are read (the filter
    reaches the Parquet scan), and only windows ending inside the day are
    kept.  ``replace=True`` overwrites an existing partition of that day (and
    only that one); a re-run gives the same partition.
    """
    start = int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    end = start + MS_PER_DAY
    events = _events(spark, tables_dir).where(
        (F.col("event_ms") >= start - (WINDOW_MS - 1)) & (F.col("event_ms") < end)
    )
    totals = trailing_totals(millisecond_totals(events), WINDOW_MS)
    alerts = totals.where(
        (F.col("sumOfOperations") > THRESHOLD) & (F.col("endTimestamp") >= start) & (F.col("endTimestamp") < end)
    )
    out = f"{output_dir or run_folder(spark, 'rolling_sum_alerts_backfill_day')}/alert_day={day}"
    write_json_lines(repeat_by_count(alerts).select(*SUMMARY_COLUMNS), out, mode="overwrite" if replace else "errorifexists")
    return read_json_lines(spark, out, SUMMARY)


STAGES = ("read", "valid", "events", "windows", "alerts")


def stage_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Per-stage row counts of one flagship run, observed on the executors
    while the same run writes the alerts (``DataFrame.observe``)."""
    raw = read_table(spark, tables_dir, "op_events")
    valid = F.col("operation").isNotNull() & F.col("event_ms").isNotNull()
    read_obs = Observation("stage_input")
    observed = raw.observe(
        read_obs,
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(valid & (F.col("operation") > 0), 1)).alias("events"),
    )
    totals = trailing_totals(millisecond_totals(window_events(observed)), WINDOW_MS)
    window_obs = Observation("stage_windows")
    totals = totals.observe(
        window_obs,
        F.coalesce(F.sum("events"), F.lit(0)).alias("windows"),
        F.coalesce(F.sum(F.when(F.col("sumOfOperations") > THRESHOLD, F.col("events"))), F.lit(0)).alias("alerts"),
    )
    alerts = repeat_by_count(totals.where(F.col("sumOfOperations") > THRESHOLD)).select(*SUMMARY_COLUMNS)
    out = output_dir or run_folder(spark, "stage_counts")
    write_json_lines(alerts, out)
    counts = {**read_obs.get, **window_obs.get}
    schema = T.StructType([T.StructField("stage", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(s, int(counts[s])) for s in STAGES], schema)


# DuckDB statement of the flagship over the shared events table.
EVENTS_ROLLING_SUM_ALERTS_SQL = """
WITH ops AS (SELECT CAST(floor(value) AS INTEGER) AS operation, epoch_us(ts) // 1000 AS t FROM events),
w AS (SELECT CAST(sum(operation) OVER win AS BIGINT) AS sumOfOperations, min(t) OVER win AS beginningTimestamp,
             max(t) OVER win AS endTimestamp
      FROM ops WHERE operation > 0 AND t IS NOT NULL
      WINDOW win AS (ORDER BY t RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE sumOfOperations > 10
"""

EVENT_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def events_rolling_sum_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship over a generic event log (``events``: ts, value): tuples
    are projected from it -- operation = floor(value), timestamp = ts in epoch
    milliseconds (``ts`` is a UTC wall-clock time, whatever the session zone) --
    then filtered, windowed and thresholded like operation tuples."""
    log = spark.read.schema(EVENT_LOG).parquet(f"{tables_dir.rstrip('/')}/events.parquet")
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    mapped = log.select(
        F.floor("value").alias("value_floor"),
        floor_div(F.timestamp_diff("MICROSECOND", epoch, F.col("ts")), 1000).alias("ts_ms"),
    )
    whole = T.StructType([T.StructField("operation", T.LongType()), T.StructField("timestamp", T.LongType())])
    tuples = project(mapped, whole, {"operation": "value_floor", "timestamp": "ts_ms"})
    positive = tuples.where((F.col("operation") > 0) & F.col("timestamp").isNotNull())
    return trailing_event_summaries(positive, WINDOW_MS, time_col="timestamp", value_col="operation", threshold=THRESHOLD)
