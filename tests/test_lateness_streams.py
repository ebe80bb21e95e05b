"""The arrival-order lateness rule on tables and on streams, including a stop
and restart from the checkpoint between micro-batches."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import T0, op_rows, ts, write_table
from eventide.operators.lateness import mark_late, with_arrival_range
from eventide.plans import lateness
from eventide.sources.tables import stream_table
from eventide.streaming.engine import ArrivalOrderStream
from eventide.streaming.jobs import EVENT_SCHEMA, LATE_EVENT
from eventide.streaming.steps import FixedWindowStep, TrailingStep

# Micro-batches of (operation, event time offset), in arrival order.
BATCHES = [
    [(1, 1000), (2, 13000)],
    [(4, 12500)],
    [(8, 2000), (16, 11999), (32, 12000), (64, 12001)],
    [(1, 100000)],
]

TRAILING = [(1, 1000, 1000), (32, 12000, 12000), (96, 12000, 12001), (100, 12000, 12500), (102, 12000, 13000), (1, 100000, 100000)]


def _batch_rows(index: int):
    rows = []
    for j, (op, t) in enumerate(BATCHES[index]):
        rows += op_rows([(op, T0 + t)], arrival=[T0 + 60_000 + index * 1000 + j])
        rows[-1]["event_id"] = 100 * index + j
    return rows


def _land(folder: str, index: int) -> None:
    write_table(folder, "op_events", _batch_rows(index), suffix=f"-{index}")
    stamp = 1_700_000_000 + index * 10
    os.utime(os.path.join(folder, f"op_events-{index}.parquet"), (stamp, stamp))


def _all_rows():
    return [r for i in range(len(BATCHES)) for r in _batch_rows(i)]


def test_table_rule_drops_exactly_the_late_rows(spark, workdir):
    folder = write_table(workdir, "op_events", _all_rows())
    kept = lateness.drop_late_rows(spark, folder).collect()
    assert sorted(r.event_ms - T0 for r in kept) == [1000, 12000, 12001, 12500, 13000, 100000]
    late = lateness.late_rows_report(spark, folder).collect()
    assert sorted((r.event_ms - T0, r.watermark_ms - T0, r.behind_ms) for r in late) == [
        (2000, 12000, 10000),
        (11999, 12000, 1),
    ]
    sweep = dict(map(tuple, lateness.lag_sweep(spark, folder).collect()))
    assert sweep == {0: 5, 1000: 2, 5000: 1, 60000: 0, 3600000: 0}


def test_rows_arriving_together_do_not_see_each_other(spark):
    # Two copies land in the same instant with the same event id; a third row
    # with the same arrival time but a larger id comes after them.
    # Columns: event_id, attempt, source_id, operation, event_ms, received_at.
    rows = [
        (1, 1, 7, 5, T0 + 10_000, ts(T0)),
        (1, 1, 7, 5, T0 + 10_000, ts(T0)),
        (2, 1, 7, 5, T0, ts(T0)),
        (3, 1, 7, 5, T0 + 1, ts(T0 + 1)),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    marked = {r.event_id: (r.watermark_ms, r.is_late) for r in mark_late(df, 1000).collect()}
    assert marked[1] == (None, False)
    assert marked[2] == (T0 + 9000, True)
    assert marked[3] == (T0 + 9000, True)


def test_stored_rows_are_all_that_the_late_mark_reads(spark):
    # Copies that arrive together, one arrival time for many rows, and a missing operation.
    rows = [(k // 2, 1, 7, None if k == 5 else k, T0 + k * 7919 % 20_000, ts(T0 + (0 if k % 3 else k))) for k in range(200)]
    df = spark.createDataFrame(rows + rows[:20], EVENT_SCHEMA)
    stored = []

    def store(ranged):
        stored.append(spark.createDataFrame(ranged.collect(), ranged.schema))
        return stored[-1]

    marked = mark_late(df, 1000, seed_ms=T0 + 3000, store=store)
    assert Counter(map(tuple, marked.collect())) == Counter(map(tuple, mark_late(df, 1000, seed_ms=T0 + 3000).collect()))
    assert [d.count() for d in stored] == [220]
    assert "Window" not in marked._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("ranges", [1, 31, 33, 47])
def test_arrival_ranges_are_even_and_in_order(spark, ranges):
    rows = spark.range(9400).select(F.timestamp_micros(F.floor(F.col("id") / 2)).alias("received_at"), F.col("id").alias("event_id"))
    ranged = with_arrival_range(rows, ("received_at", "event_id"), ranges, 9400)
    found = ranged.groupBy("_range").agg(F.count("*").alias("n"), F.min("event_id").alias("a"), F.max("event_id").alias("b")).orderBy("_range").collect()
    assert max(r.n for r in found) < 3 * 9400 / ranges
    assert all(r.n == 1 for r in found if r["_range"] % 2) and len([r for r in found if r["_range"] % 2]) >= ranges
    assert all(x.b < y.a for x, y in zip(found, found[1:]))
    assert "aggregate(" not in ranged._jdf.queryExecution().optimizedPlan().toString()


def _stream(spark, root, step):
    return ArrivalOrderStream(spark, root, step, EVENT_SCHEMA, lag_ms=1000)


@pytest.mark.parametrize("restart_after", [1, 2])
def test_stream_matches_table_rule_across_restart(spark, workdir, restart_after):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    root = os.path.join(workdir, "run")
    for i in range(restart_after):
        _land(landing, i)
    step = TrailingStep(5000, keep=("event_id", "attempt"))
    _stream(spark, root, step).run(stream_table(spark, landing, "op_events", 1), flush=False)
    for i in range(restart_after, len(BATCHES)):
        _land(landing, i)
    stream = _stream(spark, root, step)
    stream.run(stream_table(spark, landing, "op_events", 1))
    got = stream.output().collect()
    assert Counter((r.sumOfOperations, r.beginningTimestamp - T0, r.endTimestamp - T0) for r in got) == Counter(TRAILING)
    assert len({(r.event_id, r.attempt) for r in got}) == len(got)
    late = stream.late(LATE_EVENT).collect()
    assert sorted(r.event_ms - T0 for r in late) == [2000, 11999]
    batches = stream.stage_counts().collect()
    assert sum(r.late_events for r in batches) == 2
    assert sum(r.emitted_rows for r in batches) == len(TRAILING)


def test_flush_emits_open_windows_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for i in range(3):
        _land(landing, i)
    root = os.path.join(workdir, "run")
    step = TrailingStep(5000, threshold=10, output_format="json")
    stream = _stream(spark, root, step)
    stream.run(stream_table(spark, landing, "op_events", 1))
    first = Counter(tuple(r) for r in stream.output().collect())
    stream.flush()
    assert Counter(tuple(r) for r in stream.output().collect()) == first
    _land(landing, 3)
    stream.run(stream_table(spark, landing, "op_events", 1))
    final = Counter((s, b - T0, e - T0) for s, b, e in map(tuple, stream.output().collect()))
    assert final == Counter(r for r in TRAILING if r[0] > 10)


def test_tumbling_stream_writes_each_window_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for i in range(len(BATCHES)):
        _land(landing, i)
    stream = _stream(spark, os.path.join(workdir, "run"), FixedWindowStep(5000))
    stream.run(stream_table(spark, landing, "op_events", 1))
    got = Counter((r.window_start - T0, r.sumOfOperations, r.beginningTimestamp - T0, r.endTimestamp - T0) for r in stream.output().collect())
    assert got == Counter([(0, 1, 1000, 1000), (10000, 102, 12000, 13000), (100000, 1, 100000, 100000)])


@pytest.mark.parametrize("rows_per_slice", [3, 40, 2_000_000])
def test_prior_max_matches_brute_force(spark, rows_per_slice):
    import random

    from eventide.operators.lateness import with_prior_max

    rng = random.Random(rows_per_slice)
    rows = []
    for i in range(300):
        arrive = T0 + rng.randrange(0, 50) * 7  # many rows share an arrival instant
        rows.append((rng.randrange(0, 40), 1, 7, 5, T0 + rng.randrange(-20_000, 20_000), ts(arrive)))
    rows += rows[:30]  # identical copies
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    scanned = with_prior_max(df, rows_per_range=rows_per_slice, min_ranges=2)
    got = Counter(
        (r.event_id, r.event_ms, r.arrived, r.prior_max_ms)
        for r in scanned.selectExpr("event_id", "event_ms", "unix_micros(received_at) AS arrived", "prior_max_ms").collect()
    )
    want = Counter()
    for eid, _, _, _, ms, at in rows:
        earlier = [m for e, _, _, _, m, a in rows if (a, e) < (at, eid)]
        want[(eid, ms, round(at.timestamp() * 1_000_000), max(earlier) if earlier else None)] += 1
    assert got == want


@pytest.mark.parametrize("arrivals", ["one stamped long ago", "all stamped alike", "one key"])
def test_no_task_gets_much_more_than_its_share(spark, arrivals):
    import datetime as dt

    from eventide.operators.lateness import with_prior_max

    n = 40_000
    old = dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)
    stamp = F.timestamp_micros(F.lit(T0 * 1000) + F.col("id") * (1 if arrivals == "one stamped long ago" else 0))
    rows = spark.range(n).select(
        (F.lit(1) if arrivals == "one key" else F.col("id")).alias("event_id"),
        F.when(F.col("id") == 5, F.lit(old)).otherwise(stamp).alias("received_at"),
        (F.lit(T0) - F.col("id")).alias("event_ms"),
    )
    scanned = with_prior_max(rows.repartition(4))
    held = [r["count"] for r in scanned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == n and max(held) < 2.2 * n / 8


def test_batch_that_dies_before_commit_is_redone_once(spark, workdir, monkeypatch):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for i in range(len(BATCHES)):
        _land(landing, i)
    root = os.path.join(workdir, "run")
    step = TrailingStep(5000, keep=("event_id", "attempt"))
    original = ArrivalOrderStream._commit
    calls = {"n": 0}

    def dies_on_second_commit(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash after the batch wrote its output")
        return original(self, *args, **kwargs)

    monkeypatch.setattr(ArrivalOrderStream, "_commit", dies_on_second_commit)
    with pytest.raises(Exception):
        _stream(spark, root, step).run(stream_table(spark, landing, "op_events", 1))
    monkeypatch.setattr(ArrivalOrderStream, "_commit", original)
    stream = _stream(spark, root, step)
    stream.run(stream_table(spark, landing, "op_events", 1))
    got = stream.output().collect()
    assert Counter((r.sumOfOperations, r.beginningTimestamp - T0, r.endTimestamp - T0) for r in got) == Counter(TRAILING)
    assert len(os.listdir(os.path.join(root, "output"))) > len([c for c in stream.commits() if not c["flushed"]])


def test_stock_watermark_stream_on_the_late_data_batches(spark, workdir):
    from eventide.streaming.native import stock_trailing_summaries

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for i in range(len(BATCHES)):
        _land(landing, i)
    out = os.path.join(workdir, "out")
    summaries = stock_trailing_summaries(stream_table(spark, landing, "op_events", 1), 5000, 1000)
    query = (
        summaries.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", os.path.join(workdir, "ckpt"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = Counter(
        (r.sumOfOperations, r.beginningTimestamp - T0, r.endTimestamp - T0)
        for r in spark.read.schema(summaries.schema).parquet(out).collect()
    )
    # The sentinel's own window is still open: nothing moved the watermark past it.
    assert got == Counter(TRAILING[:-1])


def test_disorder_within_the_lag_does_not_change_the_stream(spark, workdir):
    import random

    from eventide.operators.trailing import trailing_summary

    rng = random.Random(11)
    events = sorted(T0 + rng.randrange(0, 30_000) for _ in range(200))
    # Arrival order shuffles neighbours, but never by 1 s or more of event time.
    arrival = sorted(range(len(events)), key=lambda i: events[i] + rng.randrange(0, 999))
    rows = []
    for rank, i in enumerate(arrival):
        rows += op_rows([(rng.randrange(1, 9), events[i])], arrival=[T0 + 100_000 + rank])
        rows[-1]["event_id"] = i
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for part in range(3):
        write_table(landing, "op_events", rows[part * 70:(part + 1) * 70], suffix=f"-{part}")
        stamp = 1_700_000_000 + part * 10
        os.utime(os.path.join(landing, f"op_events-{part}.parquet"), (stamp, stamp))
    stream = _stream(spark, os.path.join(workdir, "run"), TrailingStep(5000, keep=("event_id", "attempt")))
    stream.run(stream_table(spark, landing, "op_events", 1))
    got = Counter(map(tuple, stream.output().collect()))
    table = spark.createDataFrame([(r["event_id"], r["attempt"], r["operation"], r["event_ms"]) for r in rows],
                                  "event_id long, attempt int, operation int, event_ms long")
    want = Counter(map(tuple, trailing_summary(table, 5000, keep=("event_id", "attempt")).collect()))
    assert got == want and sum(got.values()) == len(rows)
