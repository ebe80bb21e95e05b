"""Window edges, ties, overflow and empty input, checked row for row, plus a
brute-force property check of the trailing window over random events."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from conftest import T0, op_rows, write_table
from eventide.operators.filters import window_events
from eventide.operators.fixed_windows import fixed_summary
from eventide.operators.trailing import trailing_event_summaries, trailing_summary
from eventide.plans import alerts, windows

# (operation, offset ms from T0): the window-edge cases.
EDGE_EVENTS = [
    (4, 0),
    (6, 1000),
    (0, 2000),
    (1, 4999),
    (20, 5000),
    (7, 7000),
    (8, 7000),
    (-3, 8000),
    (10, 20000),
    (99, 30000),
]

EXPECTED_TRAILING = [
    (4, 0, 0),
    (10, 0, 1000),
    (11, 0, 4999),
    (27, 1000, 5000),
    (36, 4999, 7000),
    (36, 4999, 7000),
    (10, 20000, 20000),
    (99, 30000, 30000),
]


def _shift(rows):
    return Counter((s, b + T0, e + T0) for s, b, e in rows)


@pytest.fixture
def edge_dir(workdir):
    return write_table(workdir, "op_events", op_rows([(op, T0 + t) for op, t in EDGE_EVENTS]))


def test_trailing_window_edges(spark, edge_dir):
    got = alerts.trailing_summary_all(spark, edge_dir).select(
        "sumOfOperations", "beginningTimestamp", "endTimestamp"
    )
    assert Counter(map(tuple, got.collect())) == _shift(EXPECTED_TRAILING)


def test_flagship_writes_json_lines(spark, edge_dir, workdir):
    out = os.path.join(workdir, "alerts")
    got = alerts.rolling_sum_alerts(spark, edge_dir, output_dir=out)
    want = _shift([r for r in EXPECTED_TRAILING if r[0] > 10])
    assert Counter(map(tuple, got.collect())) == want
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                lines += [ln.rstrip("\n") for ln in fh if ln.strip()]
    assert Counter(lines) == Counter(
        f'{{"sumOfOperations":{s},"beginningTimestamp":{b},"endTimestamp":{e}}}'
        for (s, b, e), n in want.items()
        for _ in range(n)
    )
    assert all(list(json.loads(ln)) == ["sumOfOperations", "beginningTimestamp", "endTimestamp"] for ln in lines)


def test_flagship_refuses_to_replace_output_unless_asked(spark, edge_dir, workdir):
    out = os.path.join(workdir, "alerts")
    alerts.rolling_sum_alerts(spark, edge_dir, output_dir=out)
    with pytest.raises(Exception):
        alerts.rolling_sum_alerts(spark, edge_dir, output_dir=out)
    again = alerts.rolling_sum_alerts(spark, edge_dir, output_dir=out, mode="overwrite")
    assert again.count() == 5


def test_tumbling_and_hopping_edges(spark, edge_dir):
    tumbling = windows.tumbling_summary(spark, edge_dir).collect()
    assert Counter(map(tuple, tumbling)) == Counter(
        (ws + T0, s, b + T0, e + T0)
        for ws, s, b, e in [(0, 11, 0, 4999), (5000, 35, 5000, 7000), (20000, 10, 20000, 20000), (30000, 99, 30000, 30000)]
    )
    hopping = windows.hopping_summary(spark, edge_dir).collect()
    assert Counter(map(tuple, hopping)) == Counter(
        (ws + T0, s, b + T0, e + T0)
        for ws, s, b, e in [
            (-5000, 11, 0, 4999),
            (0, 46, 0, 7000),
            (5000, 35, 5000, 7000),
            (15000, 10, 20000, 20000),
            (20000, 10, 20000, 20000),
            (25000, 99, 30000, 30000),
            (30000, 99, 30000, 30000),
        ]
    )


def test_sum_is_exact_in_64_bits_and_nulls_are_dropped(spark, workdir):
    rows = op_rows([(2147483647, T0), (1, T0 + 1), (None, T0 + 2), (5, None)])
    folder = write_table(workdir, "op_events", rows)
    got = alerts.trailing_summary_all(spark, folder).orderBy("endTimestamp").collect()
    assert [r.sumOfOperations for r in got] == [2147483647, 2147483648]


def test_empty_input_gives_no_rows(spark, workdir):
    folder = write_table(workdir, "op_events", op_rows([(0, T0), (-1, T0 + 1), (None, T0 + 2)]))
    assert windows.summarize_all(spark, folder).count() == 0
    assert alerts.trailing_summary_all(spark, folder).count() == 0
    assert alerts.rolling_sum_alerts(spark, folder).count() == 0


def _brute_force(events, length, by_key):
    out = Counter()
    for key, op, t in events:
        inside = [(o, u) for k, o, u in events if (k == key or not by_key) and t - length < u <= t]
        out[(key if by_key else None, sum(o for o, _ in inside), min(u for _, u in inside), t)] += 1
    return out


@pytest.mark.parametrize("bucket_ms", [5000, 7919, 60000])
@pytest.mark.parametrize("by_key", [False, True])
def test_trailing_window_matches_brute_force(spark, bucket_ms, by_key):
    rng = random.Random(bucket_ms * 2 + by_key)
    events = []
    for _ in range(400):
        key = rng.choice([1, 2, 3, 3, 3, 3])  # key 3 is hot
        t = T0 + rng.randrange(0, 60_000)
        events.append((key, rng.choice([1, 5, 50, 99]), t))
    events += [events[0], events[1]]  # identical repeated rows
    df = spark.createDataFrame(events, "source_id long, operation int, event_ms long")
    by = ("source_id",) if by_key else ()
    got = trailing_event_summaries(df, 5000, by=by, bucket_ms=bucket_ms)
    cols = (["source_id"] if by_key else []) + ["sumOfOperations", "beginningTimestamp", "endTimestamp"]
    rows = Counter(
        ((r[0] if by_key else None), *tuple(r)[-3:]) for r in got.select(*cols).collect()
    )
    assert rows == _brute_force(events, 5000, by_key)


def test_trailing_summary_keeps_event_identity(spark):
    df = spark.createDataFrame(
        [(1, 1, 5, T0), (2, 1, 6, T0 + 10), (2, 2, 6, T0 + 10), (3, 1, 7, T0 + 6000)],
        "event_id long, attempt int, operation int, event_ms long",
    )
    got = trailing_summary(df, 5000, keep=("event_id", "attempt")).collect()
    assert Counter(map(tuple, got)) == Counter(
        [(1, 1, 5, T0, T0), (2, 1, 17, T0, T0 + 10), (2, 2, 17, T0, T0 + 10), (3, 1, 7, T0 + 6000, T0 + 6000)]
    )


def test_unkeyed_window_never_uses_a_single_partition(spark, edge_dir):
    events = window_events(spark.read.parquet(f"{edge_dir}/op_events.parquet"))
    plan = trailing_event_summaries(events, 5000)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    fixed = fixed_summary(events, 10_000, 5000)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in fixed


def test_filters_reach_the_parquet_scan(spark, edge_dir):
    events = window_events(spark.read.parquet(f"{edge_dir}/op_events.parquet")).select("operation", "event_ms")
    plan = events._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert {"IsNotNull(event_ms)", "IsNotNull(operation)", "GreaterThan(operation,0)"} <= set(pushed.split(", "))
    assert "ReadSchema: struct<operation:int,event_ms:bigint>" in plan


def test_backfill_replaces_only_its_day(spark, workdir):
    day0 = 1772668800000  # 2026-03-05 00:00 UTC
    rows = op_rows([(50, day0 - 2000), (20, day0 + 1000), (30, day0 + 86_400_000 + 5)])
    folder = write_table(workdir, "op_events", rows)
    out = os.path.join(workdir, "alerts_by_day")
    # Another day's partition, made by this test, must survive the backfill.
    other = spark.createDataFrame([(1, 2, 3, "2026-03-04")], "sumOfOperations long, beginningTimestamp long, endTimestamp long, alert_day string")
    other.write.partitionBy("alert_day").json(out)
    first = alerts.rolling_sum_alerts_backfill_day(spark, folder, "2026-03-05", output_dir=out)
    assert [tuple(r) for r in first.collect()] == [(70, day0 - 2000, day0 + 1000)]
    with pytest.raises(AnalysisException):
        alerts.rolling_sum_alerts_backfill_day(spark, folder, "2026-03-05", output_dir=out)
    again = alerts.rolling_sum_alerts_backfill_day(spark, folder, "2026-03-05", output_dir=out, replace=True)
    assert [tuple(r) for r in again.collect()] == [(70, day0 - 2000, day0 + 1000)]
    assert spark.read.json(f"{out}/alert_day=2026-03-04").count() == 1


def test_stage_counts_never_grow(spark, edge_dir):
    counts = dict(map(tuple, alerts.stage_counts(spark, edge_dir).collect()))
    assert counts == {"read": 10, "valid": 10, "events": 8, "windows": 8, "alerts": 5}


def test_threshold_sweep_and_json_lines(spark, edge_dir):
    sweep = dict(map(tuple, alerts.threshold_sweep(spark, edge_dir).collect()))
    assert sweep == {10: 5, 100: 0, 1000: 0, 10000: 0, 100000: 0}
    lines = [r.json for r in alerts.alert_json_lines(spark, edge_dir).collect()]
    assert f'{{"sumOfOperations":11,"beginningTimestamp":{T0},"endTimestamp":{T0 + 4999}}}' in lines


@pytest.mark.parametrize(("length", "slide"), [(10, 5), (10, 4), (7, 3), (4, 10), (5, 10), (6, 6)])
def test_hopping_windows_match_a_plain_count(spark, length, slide):
    draw = random.Random(length * slide)
    events = [(draw.randint(1, 2**40), draw.randint(-60, 60)) for _ in range(80)]
    table = spark.createDataFrame(events, "operation long, event_ms long")
    expected = Counter()
    for start in range(-80, 81):
        inside = [(v, t) for v, t in events if start % slide == 0 and start <= t < start + length]
        if inside:
            expected[start, sum(v for v, _ in inside), min(t for _, t in inside), max(t for _, t in inside)] += 1
    assert Counter(map(tuple, fixed_summary(table, length, slide).collect())) == expected


def test_hopping_windows_copy_panes_not_events(spark):
    events = spark.range(1000).selectExpr("id as operation", "id as event_ms")
    plan = fixed_summary(events, 100, 25)._jdf.queryExecution().executedPlan().toString()
    # The lower a step stands in the plan, the earlier it runs.
    assert plan.index("Generate explode") < plan.index("partial_sum(operation")
