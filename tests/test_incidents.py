"""Incidents, as-of joins and the comparison of live with full alerts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
from conftest import T0, arrow_schema, op_rows, ts, write_table
from eventide.operators.as_of import latest_mark
from eventide.operators.incidents import merge_windows
from eventide.plans import incidents, runs

WINDOWS = "source_id long, beginning_ms long, end_ms long, alerts long, peak_sum long"


def merged_plainly(windows):
    out = []
    for source, begin, end, alerts, peak in sorted(windows, key=lambda w: (w[0], w[2])):
        if out and out[-1][0] == source and begin <= out[-1][2]:
            last = out[-1]
            out[-1] = (source, min(last[1], begin), end, last[3] + alerts, max(last[4], peak))
        else:
            out.append((source, begin, end, alerts, peak))
    return Counter(out)


def test_windows_merge_across_slots(spark):
    draw = random.Random(2)
    windows = []
    for source in range(4):
        end = -5000
        for _ in range(120):
            end += draw.choice([1, 30, 80, 400])
            windows.append((source, end - draw.choice([0, 60, 99]), end, draw.randint(1, 3), draw.randint(11, 99)))
    # Windows of one length begin in the order in which they end.
    windows = [(s, max(b, e - 99), e, a, p) for s, b, e, a, p in windows]
    for k in range(1, len(windows)):
        if windows[k][0] == windows[k - 1][0]:
            windows[k] = (windows[k][0], max(windows[k][1], windows[k - 1][1]), *windows[k][2:])
    table = spark.createDataFrame(windows, WINDOWS)
    for slot in (100, 250, 10_000_000):
        assert Counter(map(tuple, merge_windows(table, ["source_id"], slot_ms=slot).collect())) == merged_plainly(windows)


def test_one_long_incident_and_a_separate_one(spark, workdir):
    events = [(6, T0 + 1000 * k) for k in range(10)] + [(6, T0 + 60_000), (6, T0 + 60_001), (6, T0 + 60_001)]
    write_table(workdir, "op_events", op_rows(events))
    got = [tuple(r) for r in incidents.alert_incidents_by_source(spark, workdir).orderBy("beginning_ms").collect()]
    assert got == [(7, T0, T0 + 9000, 9, 30), (7, T0 + 60_000, T0 + 60_001, 2, 18)]


def test_latest_mark_matches_a_search(spark):
    draw = random.Random(3)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def moment():
        return start + dt.timedelta(minutes=draw.randint(0, 400))

    marks = [(draw.choice(["a", "b", None]), moment(), k) for k in range(40)] + [("a", start + dt.timedelta(minutes=5), k) for k in (90, 91)]
    rows = [(draw.choice(["a", "b", "c", None]), moment(), k) for k in range(200)] + [("a", None, 900), ("a", start + dt.timedelta(minutes=5), 901)]
    got = latest_mark(
        spark.createDataFrame(rows, "who string, at timestamp, slot int"), spark.createDataFrame(marks, "who string, since timestamp, mark int"), "who", "at", "since", "mark"
    )
    for who, at, slot, mark in [(r.who, r.at, r.slot, r.mark) for r in got.collect()]:
        _, when, _ = next(r for r in rows if r[2] == slot)
        known = [(s, m) for w, s, m in marks if w == who and w is not None and when and s <= when]
        assert mark == (max(known)[1] if known else None)
    assert got.count() == len(rows)


def test_outcomes_of_equal_starts_resends_and_missing_replies(spark, workdir):
    starts = [(1, "m", ts(T0)), (2, "m", ts(T0)), (3, "m", ts(T0 + 60_000)), (4, "x", ts(T0))]
    sends = [
        (10, "m", 0, -5, "w1", 9),  # before any start
        (11, "m", 0, 0, "w1", None),
        (12, "m", 0, 2000, "w2", 70_000),  # resent; answered after the next start
        (13, "m", 0, 3000, "w0", 70_000),
        (14, "m", 1, 61_000, "w1", None),
        (14, "m", 1, 61_000, "w1", None),  # a repeated log row
        (15, "y", 5, 0, None, -1),
        (16, "m", None, 0, "w1", 1),
    ]
    requests = [{"request_id": i, "master_id": m, "n": n, "sent_at": ts(T0 + s), "worker_id": w, "replied_at": None if r is None else ts(T0 + r)} for i, m, n, s, w, r in sends]
    write_table(workdir, "fib_requests", requests)
    write_table(workdir, "fib_runs", [dict(zip(("run_id", "master_id", "started_at"), s)) for s in starts])
    got = {(r.master_id, r.run_id, r.n): (r.sends, r.worker_id, r.wait_us) for r in runs.run_task_outcomes(spark, workdir).collect()}
    assert got == {
        ("m", None, 0): (1, "w1", 14_000),
        ("m", 2, 0): (3, "w2", 70_000_000),
        ("m", 3, 1): (1, None, None),
        ("y", None, 5): (1, None, -1000),
    }


def test_a_late_event_gives_missed_and_wrong_alerts(spark, workdir):
    # The second event arrives last, 9 s behind: live windows miss it.
    events = [(8, T0), (20, T0 + 1000), (8, T0 + 2000), (50, T0 + 10_000)]
    write_table(workdir, "op_events", op_rows(events, arrival=[T0, T0 + 99_000, T0 + 2000, T0 + 10_000]))
    [row] = incidents.live_alert_reconciliation(spark, workdir).collect()
    # Full: 28, 36 and 50.  Live: 16 instead of 36, and 50.
    assert (row.full_alerts, row.live_alerts, row.missed_alerts, row.wrong_alerts) == (3, 2, 2, 1)


def test_no_events_no_incidents(spark, workdir):
    pq.write_table(arrow_schema("op_events").empty_table(), os.path.join(workdir, "op_events.parquet"))
    assert incidents.alert_incidents_by_source(spark, workdir).collect() == []
    assert incidents.live_alert_reconciliation(spark, workdir).collect() == []
