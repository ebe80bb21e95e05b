"""What operators of the alert job look at: incidents instead of single alerts, and the days
on which late data spoiled the live alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import utc_day_of_ms
from eventide.operators.filters import window_events
from eventide.operators.incidents import merge_windows
from eventide.operators.lateness import mark_late
from eventide.operators.trailing import millisecond_totals, trailing_totals
from eventide.sources.tables import read_table

# Incidents by comparing each alert with the one before it.
ALERT_INCIDENTS_BY_SOURCE_SQL = """
WITH w AS (SELECT source_id, event_ms AS t, sum(operation) OVER win AS s, min(event_ms) OVER win AS b
           FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL
           WINDOW win AS (PARTITION BY source_id ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)),
a AS (SELECT *, CASE WHEN b <= lag(t) OVER (PARTITION BY source_id ORDER BY t) THEN 0 ELSE 1 END AS fresh FROM w WHERE s > 10),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY source_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS incident FROM a)
SELECT source_id, min(b) AS beginning_ms, max(t) AS end_ms, count(*)::BIGINT AS alerts, max(s)::BIGINT AS peak_sum
FROM g GROUP BY source_id, incident
"""

# Both sets of alerts with their counts, then the difference of the counts.
LIVE_ALERT_RECONCILIATION_SQL = """
WITH ev AS (SELECT * FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL),
m AS (SELECT *, max(event_ms) OVER (ORDER BY received_at, event_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS prior_max FROM ev),
f AS (SELECT event_ms AS t, sum(operation) OVER w AS s, min(event_ms) OVER w AS b FROM ev
      WINDOW w AS (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)),
l AS (SELECT event_ms AS t, sum(operation) OVER w AS s, min(event_ms) OVER w AS b FROM m
      WHERE prior_max IS NULL OR event_ms >= prior_max - 1000
      WINDOW w AS (ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)),
n AS (SELECT t, s, b, sum(f) AS f, sum(l) AS l FROM
      (SELECT t, s, b, 1 AS f, 0 AS l FROM f WHERE s > 10 UNION ALL SELECT t, s, b, 0, 1 FROM l WHERE s > 10) GROUP BY ALL)
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS day, sum(f)::BIGINT AS full_alerts, sum(l)::BIGINT AS live_alerts,
       sum(greatest(f - l, 0))::BIGINT AS missed_alerts, sum(greatest(l - f, 0))::BIGINT AS wrong_alerts
FROM n GROUP BY 1
"""


def alert_incidents_by_source(spark: SparkSession, tables_dir: str, length_ms: int = 5000, threshold: int = 10) -> DataFrame:
    """Each source's alerts whose windows share events, merged into one incident with
    its span, number of alerts and greatest sum."""
    events = window_events(read_table(spark, tables_dir, "op_events"))
    totals = trailing_totals(millisecond_totals(events, ("source_id",)), length_ms, ("source_id",)).where(F.col("sumOfOperations") > threshold)
    windows = totals.select(
        "source_id", F.col("beginningTimestamp").alias("beginning_ms"), F.col("endTimestamp").alias("end_ms"), F.col("events").alias("alerts"), F.col("sumOfOperations").alias("peak_sum")
    )
    return merge_windows(windows, ("source_id",))


def live_alert_reconciliation(spark: SparkSession, tables_dir: str, length_ms: int = 5000, lag_ms: int = 1000, threshold: int = 10) -> DataFrame:
    """Per day, how the live job's alerts differ from those over all events.

    All events of a millisecond raise the same alert, so the two sets are compared by
    their counts for each millisecond.
    """
    events = window_events(read_table(spark, tables_dir, "op_events")).select("event_id", "received_at", "operation", "event_ms")
    marked = mark_late(events, lag_ms)

    def alerts(of: DataFrame, name: str) -> DataFrame:
        found = trailing_totals(millisecond_totals(of), length_ms).where(F.col("sumOfOperations") > threshold)
        return found.select("event_ms", F.col("events").alias(name), F.struct("sumOfOperations", "beginningTimestamp").alias(f"{name}_alert"))

    both = alerts(events, "every").join(alerts(marked.where(~F.col("is_late")), "live"), "event_ms", "left")
    live = F.coalesce("live", F.lit(0))
    struck = F.when(F.col("every_alert") == F.col("live_alert"), F.least("every", live)).otherwise(0)
    return both.groupBy(utc_day_of_ms("event_ms").alias("day")).agg(
        F.sum("every").alias("full_alerts"), F.sum(live).alias("live_alerts"), F.sum(F.col("every") - struck).alias("missed_alerts"), F.sum(live - struck).alias("wrong_alerts")
    )
