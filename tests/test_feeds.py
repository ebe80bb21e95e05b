"""Streams on Spark's native sinks: exactly-once output across restarts."""

from __future__ import annotations

import os
from collections import Counter

from conftest import T0, ts, write_table
from eventide.plans import fibonacci, raw
from eventide.streaming import feeds


def _int_rows(start: int, count: int) -> list[dict]:
    return [
        {"event_id": start + i, "source_id": 9, "random_int": (start + i) % 100 if i % 7 else None,
         "event_ms": T0 + (start + i) * 1000, "received_at": ts(T0 + (start + i) * 1000 + 20)}
        for i in range(count)
    ]


def test_int_feed_passes_everything_once_across_restart(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    root = os.path.join(workdir, "run")
    first = _int_rows(0, 50)
    first.append(dict(first[3]))  # a row landed twice passes through twice
    write_table(landing, "int_events", first, suffix="-0")
    feeds.random_int_feed(spark, landing, root=root)
    write_table(landing, "int_events", _int_rows(50, 30), suffix="-1")
    out = feeds.random_int_feed(spark, landing, root=root)
    want = Counter((r["event_id"], r["random_int"], r["event_ms"]) for r in first + _int_rows(50, 30))
    assert Counter(map(tuple, out.collect())) == want


def test_fibonacci_stream_answers_each_request_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    root = os.path.join(workdir, "run")
    log = [
        {"request_id": i, "master_id": "m", "n": n, "sent_at": ts(T0 + i * 1000), "worker_id": "w",
         "replied_at": ts(T0 + i * 1000 + 5)}
        for i, n in enumerate([0, 1, 2, 93, None, 10])
    ]
    write_table(landing, "fib_requests", log[:4], suffix="-0")
    feeds.fibonacci_replies_stream(spark, landing, root=root)
    write_table(landing, "fib_requests", log[2:], suffix="-1")  # requests 2 and 3 are logged again
    out = {r.request_id: (r.n, r.fib, r.label) for r in feeds.fibonacci_replies_stream(spark, landing, root=root).collect()}
    assert out == {
        0: (0, 0, "Fib 0: 0"),
        1: (1, 1, "Fib 1: 1"),
        2: (2, 1, "Fib 2: 1"),
        3: (93, -6246583658587674878, "Fib 93: -6246583658587674878"),
        4: (None, None, None),
        5: (10, 55, "Fib 10: 55"),
    }
    assert feeds.fibonacci_replies_stream(spark, landing, root=root).count() == 6


def test_raw_ingest_equals_batch_parse(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    streamed = Counter(map(tuple, feeds.raw_tuples_stream_ingest(spark, folder).collect()))
    batch = Counter(map(tuple, raw.parse_raw_tuples(spark, folder).collect()))
    assert streamed == batch


def test_latency_quantiles_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    lat = sorted(r.latency_ms for r in fibonacci._latencies(spark, folder).select("latency_ms").collect())
    n = len(lat)
    for r in fibonacci.reply_latency_quantiles(spark, folder).collect():
        assert sum(1 for v in lat if v <= r.latency_ms) >= (r.quantile - 0.01) * n
        assert sum(1 for v in lat if v >= r.latency_ms) >= (1 - r.quantile - 0.01) * n


def test_stream_preview_equals_table_preview(spark, workdir):
    from eventide.plans.feeds import random_int_preview
    from eventide.sources.tables import stream_table

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    rows = list(reversed(_int_rows(0, 60)))  # later rows land first
    write_table(landing, "int_events", rows[:35], suffix="-0")
    write_table(landing, "int_events", rows[35:], suffix="-1")
    stream = stream_table(spark, landing, "int_events", max_files_per_trigger=1).select(
        "event_id", "random_int", "event_ms", "received_at"
    )
    got = feeds.stream_preview(spark, stream, 20).collect()
    table = write_table(workdir, "int_events", rows)
    want = random_int_preview(spark, table, 20).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
