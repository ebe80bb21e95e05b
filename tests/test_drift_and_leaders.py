"""Members of landed JSON, and the sources that lead alerts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import T0, op_rows, ts, write_table
from eventide.operators.top_source import top_of_windows
from eventide.plans import alerts, raw


def test_drift_counts_lines_and_arrivals(spark, workdir):
    bodies = ['{"operation":1,"timestamp":2}', '{"operation":"1","operation":"2"}', '{"operation":7}', "no JSON", None]
    rows = [{"line_id": i, "topic": "operations", "received_at": ts(T0 + i * 1000), "body": b} for i, b in enumerate(bodies)]
    write_table(workdir, "raw_tuples", rows)
    got = {(r.member, r.type): (r.lines, (r.last_received_at - r.first_received_at).seconds) for r in raw.raw_tuples_schema_drift(spark, workdir).collect()}
    assert got == {("operation", "integer"): (2, 2), ("timestamp", "integer"): (1, 0), ("operation", "string"): (1, 0)}


def leaders(events, length):
    """(end, keys, top key, its sum) of the window up to each event."""
    out = set()
    for end in {t for _, _, t in events}:
        sums = defaultdict(int)
        for source, value, t in events:
            if end - length < t <= end:
                sums[source] += value
        top = min(sums, key=lambda s: (-sums[s], s))
        out.add((end, len(sums), top, sums[top]))
    return out


@pytest.mark.parametrize(("length", "slot"), [(1, 64), (7, 64), (100, 64), (300, 64), (64, 65_536)])
def test_leaders_match_a_plain_count(spark, length, slot):
    draw = random.Random(length)
    events = [(draw.randint(-2, 3), draw.choice([1, 5, 2**40]), draw.randint(-400, 400)) for _ in range(300)]
    table = spark.createDataFrame(events, "source_id long, operation long, event_ms long")
    ends = table.select("event_ms").distinct().withColumnRenamed("event_ms", "endTimestamp")
    got = {tuple(r) for r in top_of_windows(ends, table, length, slot_ms=slot).collect()}
    assert got == leaders(events, length)


def test_an_event_is_copied_only_for_the_slots_it_reaches(spark):
    events = spark.range(1000).selectExpr("id % 7 as source_id", "1L as operation", "id * 65536 as event_ms")
    windows = events.selectExpr("event_ms as endTimestamp")
    plan = top_of_windows(windows, events, 5000)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate ") == 1


def test_alerts_at_the_ends_of_time_name_their_source(spark, workdir):
    least, most = -(2**63), 2**63 - 1
    write_table(workdir, "op_events", op_rows([(11, least), (12, most), (5, most - 4999)], source=least) + op_rows([(20, most - 5000), (12, most)], source=most))
    got = {tuple(r) for r in alerts.alert_top_source(spark, workdir).collect()}
    assert got == {
        (least, least, 11, 1, least, 11),
        (most - 5000, most - 5000, 20, 1, most, 20),
        (most - 4999, most - 5000, 25, 2, most, 20),
        (most, most - 4999, 29, 2, least, 17),
    }


def test_no_events_no_leaders(spark, workdir):
    write_table(workdir, "op_events", [])
    assert alerts.alert_top_source(spark, workdir).count() == 0
