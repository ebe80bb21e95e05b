"""Jobs compared with their DuckDB statements over the shared tables (sf0.01
and the small copy with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from eventide.plans import alerts, delivery, feeds, fibonacci, lateness, windows

CASES = {
    "rolling_sum_alerts": (alerts.rolling_sum_alerts, alerts.ROLLING_SUM_ALERTS_SQL),
    "rolling_sum_alerts_by_source": (alerts.rolling_sum_alerts_by_source, alerts.ROLLING_SUM_ALERTS_BY_SOURCE_SQL),
    "rolling_sum_alerts_once": (alerts.rolling_sum_alerts_once, alerts.ROLLING_SUM_ALERTS_ONCE_SQL),
    "trailing_summary_1h_by_source": (alerts.trailing_summary_1h_by_source, alerts.TRAILING_SUMMARY_1H_BY_SOURCE_SQL),
    "alerts_per_source_hourly": (alerts.alerts_per_source_hourly, alerts.ALERTS_PER_SOURCE_HOURLY_SQL),
    "hopping_summary_by_source": (windows.hopping_summary_by_source, windows.HOPPING_SUMMARY_BY_SOURCE_SQL),
    "tumbling_alerts": (windows.tumbling_alerts, windows.TUMBLING_ALERTS_SQL),
    "late_rows_by_source": (lateness.late_rows_by_source, lateness.LATE_ROWS_BY_SOURCE_SQL),
    "duplicate_delivery_report": (delivery.duplicate_delivery_report, delivery.DUPLICATE_DELIVERY_REPORT_SQL),
    "dedupe_deliveries": (delivery.dedupe_deliveries, delivery.DEDUPE_DELIVERIES_SQL),
    "event_time_stamping": (delivery.event_time_stamping, delivery.EVENT_TIME_STAMPING_SQL),
    "fibonacci_replies": (fibonacci.fibonacci_replies, fibonacci.FIBONACCI_REPLIES_SQL),
    "resent_requests": (fibonacci.resent_requests, fibonacci.RESENT_REQUESTS_SQL),
    "reply_latency_by_worker": (fibonacci.reply_latency_by_worker, fibonacci.REPLY_LATENCY_BY_WORKER_SQL),
    "worker_peak_backlog": (fibonacci.worker_peak_backlog, fibonacci.WORKER_PEAK_BACKLOG_SQL),
    "random_int_preview": (feeds.random_int_preview, feeds.RANDOM_INT_PREVIEW_SQL),
    "events_rolling_sum_alerts": (alerts.events_rolling_sum_alerts, alerts.EVENTS_ROLLING_SUM_ALERTS_SQL),
    "source_gap_report": (delivery.source_gap_report, delivery.SOURCE_GAP_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return round(v.timestamp() * 1_000_000)
        return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def _duck(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("op_events", "int_events", "raw_tuples", "fib_requests", "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(map(_norm, r)) for r in con.sql(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, scale)
    got = Counter(tuple(map(_norm, r)) for r in job(spark, folder).collect())
    assert got == _duck(folder, sql)


def test_approximate_reports_are_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact = _duck(
        folder,
        "SELECT (event_ms // 3600000) * 3600000, count(DISTINCT source_id) FROM op_events "
        "WHERE event_ms IS NOT NULL GROUP BY 1",
    )
    approx = {r.hour_start: r.active_sources for r in delivery.active_sources_per_hour_approx(spark, folder).collect()}
    exact_map = dict(exact.keys())
    assert set(approx) == set(exact_map)
    assert all(abs(approx[h] - n) <= round(0.05 * n) for h, n in exact_map.items())
    sums = sorted(
        v[0]
        for v, k in _duck(
            folder,
            "SELECT sum(operation) OVER (PARTITION BY source_id ORDER BY event_ms RANGE BETWEEN 4999 PRECEDING "
            "AND CURRENT ROW) FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL",
        ).items()
        for _ in range(k)
    )
    n = len(sums)
    for r in alerts.window_sum_quantiles(spark, folder).collect():
        below = sum(1 for s in sums if s <= r.sum_value)
        above = sum(1 for s in sums if s >= r.sum_value)
        assert below >= (r.quantile - 0.01) * n and above >= (1 - r.quantile - 0.01) * n
