"""Results do not depend on the session time zone."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from eventide.plans import alerts, delivery, lateness, raw, tables


@pytest.mark.parametrize(
    "job",
    [
        delivery.event_time_stamping,
        lateness.late_rows_report,
        raw.raw_quality_daily,
        alerts.rolling_sum_alerts_backfill_day,
        alerts.events_rolling_sum_alerts,
        tables.ingest_operations,
    ],
)
def test_same_result_in_any_session_time_zone(spark, data_dir, job):
    folder = os.path.join(data_dir, "odd")
    utc = Counter(map(tuple, job(spark, folder).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = Counter(map(tuple, job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
