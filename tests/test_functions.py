"""Column functions: JSON tuple validation, Fibonacci answers, time helpers."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from conftest import T0, ts, write_table
from eventide.functions.fibonacci import fibonacci, fibonacci_label
from eventide.plans import raw

NBSP = " "

# Landed lines made up for the test: (topic, body, expected status).
LINES = [
    ("operations", '{"operation":42,"timestamp":1772409600123}', "ok"),
    ("random-ints", '{"randomInt":7,"timestamp":1772409600123}', "ok"),
    ("operations", ' \r\n{ "timestamp" : 5 ,\t"operation" : -3 }\n ', "ok"),
    ("operations", '{"operation":1,"timestamp":2,"note":"' + "x" * 30000 + '"}', "ok"),
    ("operations", '{"Operation":1,"operation":2,"timestamp":3}', "ok"),
    ("operations", '{"operation":2147483647,"timestamp":-9223372036854775808}', "ok"),
    ("operations", None, "empty"),
    ("operations", "", "empty"),
    ("operations", " \t\r\n", "empty"),
    ("operations", '{"operation":42,"timest', "malformed"),
    ("operations", "[1, 2]", "malformed"),
    ("operations", "42", "malformed"),
    ("operations", '{"operation":1,"timestamp":2}{"a":1}', "malformed"),
    ("operations", '{"operation":1,"operation":1,"timestamp":2}', "malformed"),
    ("operations", '{"operation":1,' + NBSP + '"timestamp":2}', "malformed"),
    ("operations", '{"operation":NaN,"timestamp":2}', "malformed"),
    ("operations", "{'operation':1,'timestamp':2}", "malformed"),
    ("operations", '{"operation":01,"timestamp":2}', "malformed"),
    ("operations", "#$%&junk" * 2000, "malformed"),
    ("operations", '{"timestamp":2}', "missing"),
    ("operations", '{"operation":null,"timestamp":2}', "missing"),
    ("operations", '{"randomInt":5,"timestamp":2}', "missing"),
    ("random-ints", '{"operation":5,"timestamp":2}', "missing"),
    ("operations", '{"OPERATION":5,"timestamp":2}', "missing"),
    ("operations", '{"operation":"42","timestamp":"oops"}', "type"),
    ("operations", '{"operation":42.0,"timestamp":2}', "type"),
    ("operations", '{"operation":4e1,"timestamp":2}', "type"),
    ("operations", '{"operation":true,"timestamp":2}', "type"),
    ("operations", '{"operation":[1],"timestamp":2}', "type"),
    ("operations", '{"operation":"1","timestamp":null}', "missing"),
    ("operations", '{"operation":2147483648,"timestamp":2}', "range"),
    ("operations", '{"operation":-2147483649,"timestamp":2}', "range"),
    ("operations", '{"operation":1,"timestamp":9223372036854775808}', "range"),
    ("operations", '{"operation":1,"timestamp":' + "9" * 5000 + "}", "range"),
]


def test_parse_and_quarantine_split_every_line(spark, workdir):
    rows = [
        {"line_id": i, "topic": t, "received_at": ts(T0 + i), "body": b} for i, (t, b, _) in enumerate(LINES)
    ]
    folder = write_table(workdir, "raw_tuples", rows)
    parsed = raw.parse_raw_tuples(spark, folder).collect()
    bad = raw.quarantine_raw_tuples(spark, folder).collect()
    assert sorted([r.line_id for r in parsed] + [r.line_id for r in bad]) == list(range(len(LINES)))
    assert {r.line_id: r.reason for r in bad} == {i: s for i, (_, _, s) in enumerate(LINES) if s != "ok"}
    values = {r.line_id: (r.value, r.event_ms) for r in parsed}
    assert values[0] == (42, 1772409600123)
    assert values[2] == (-3, 5)
    assert values[4] == (2, 3)
    assert values[5] == (2147483647, -9223372036854775808)
    daily = Counter({(r.topic, r.status): r.lines for r in raw.raw_quality_daily(spark, folder).collect()})
    assert sum(daily.values()) == len(LINES)


GOLDEN = {0: 0, 1: 1, 2: 1, 3: 2, 4: 3, 5: 5, 6: 8, 7: 13, 8: 21, 9: 34, 10: 55, 11: 89}
EDGES = {
    -3: -3,
    46: 1836311903,
    47: 2971215073,
    92: 7540113804746346429,
    93: -6246583658587674878,
    94: 1293530146158671551,
}


def _wrapped(n: int) -> int:
    if n <= 1:
        return n
    a, b = 0, 1
    for _ in range(n):
        a, b = b, (a + b) % 2**64
    return a - 2**64 if a >= 2**63 else a


def test_fibonacci_values_and_labels(spark):
    ns = [*GOLDEN, *EDGES, 150, 1000, 4999, None]
    df = spark.createDataFrame([(n,) for n in ns], "n int")
    rows = df.select("n", fibonacci("n").alias("fib")).select("n", "fib", fibonacci_label("n", "fib").alias("label")).collect()
    got = {r.n: (r.fib, r.label) for r in rows}
    for n, fib in {**GOLDEN, **EDGES}.items():
        assert got[n] == (fib, f"Fib {n}: {fib}")
    for n in (150, 1000, 4999):
        assert got[n][0] == _wrapped(n)
    assert got[None] == (None, None)


def test_fibonacci_plan_has_no_python(spark):
    df = spark.range(10).selectExpr("cast(id as int) as n").select(fibonacci("n"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_reply_labels_follow_the_shared_counter(spark, workdir):
    # A made-up request log of one master: the first send of n = 2 is answered
    # late, after its resend was answered, so both replies advance the shared
    # counter and the labels drift ahead of n; n = 5 is never answered and does
    # not advance it; a second run starts at n = 0 the next day.
    day = 86_400_000
    sends = [(0, 0, 10), (1, 1000, 1010), (2, 2000, 3050), (2, 3000, 3010), (3, 4000, 4010),
             (5, 5000, None), (0, day, day + 10), (1, day + 1000, day + 1010)]
    rows = [
        {"request_id": i, "master_id": "m", "n": n, "sent_at": ts(T0 + s),
         "worker_id": "w", "replied_at": ts(T0 + r) if r is not None else None}
        for i, (n, s, r) in enumerate(sends)
    ]
    rows.append(dict(rows[1]))  # a repeated log row
    from eventide.plans.fibonacci import master_reply_labels

    folder = write_table(workdir, "fib_requests", rows)
    got = {r.request_id: (r.run, r.reply_index, r.label) for r in master_reply_labels(spark, folder).collect()}
    assert got == {
        0: (1, 0, "Fib 0: 0"),
        1: (1, 1, "Fib 1: 1"),
        3: (1, 2, "Fib 2: 1"),
        2: (1, 3, "Fib 3: 1"),
        4: (1, 4, "Fib 4: 2"),
        6: (2, 0, "Fib 0: 0"),
        7: (2, 1, "Fib 1: 1"),
    }


def test_rejected_share_per_producer(spark, workdir):
    good = '{"operation":1,"timestamp":5}'
    lines = [(1, good), (2, "{"), (3, good), (4, None), (5, good)]  # made up for the test
    write_table(workdir, "raw_tuples", [{"line_id": i, "topic": "operations", "body": b} for i, b in lines])
    write_table(workdir, "raw_senders", [{"line_id": i, "source_id": s} for i, s in [(1, 7), (2, 7), (3, 8), (4, None)]])
    got = {tuple(r) for r in raw.raw_tuples_quality_by_source(spark, workdir).collect()}
    assert got == {(7, 2, 1, 0.5), (8, 1, 0, 0.0), (None, 2, 1, 0.5)}


# Rejected lines made up for the test, with the tuple that can be read from each.
REPAIRS = [
    ('{"operation":"42","timestamp":"1700000000000"}', (42, 1_700_000_000_000)),
    ('{"operation":42.0,"timestamp":17e2}', (42, 1700)),
    ('{"operation":4.2e1,"timestamp":5}', (42, 5)),
    ('{"OPERATION":-0.0,"TimeStamp":5}', (0, 5)),
    (f'{NBSP}{{{NBSP}"operation"{NBSP}: 7,"timestamp":5}}{NBSP}', (7, 5)),
    ('{"operation":"7","timestamp":5,"x":1,"x":[2,{"operation":3}]}', (7, 5)),
    ('{"operation":7,"timestamp":5,"x":1,"x":2}', (7, 5)),
    ('{"operation":7,"timestamp":5}', None),  # valid as it is
    ('{"operation":7,"Operation":7,"timestamp":5}', None),
    ('{"operation":"7 ","timestamp":5}', None),
    ('{"operation":" 7","timestamp":5}', None),
    ('{"operation":"07","timestamp":5}', None),
    ('{"operation":7.5,"timestamp":5}', None),
    ('{"operation":1e999999999999,"timestamp":5}', None),
    ('{"operation":1e-999999999999,"timestamp":5}', None),
    ('{"operation":2147483648.0,"timestamp":5}', None),
    ('{"operation":true,"timestamp":5}', None),
    ('{"operation":null,"timestamp":5}', None),
    ('{"operation":"7"}', None),
    ('{"randomInt":"7","timestamp":5}', None),
    ('{"operation":"7","timestamp":5', None),
    ('["7"]', None),
    ("", None),
    (None, None),
]


def test_one_parser_types_and_judges_lines(spark, workdir):
    lines = [
        f'{{"operation":70,"timestamp":{2**63 - 1}}}',
        f'{{"operation":70,"timestamp":{-(2**63)}}}',
        f'{{"operation":7,"timestamp":5,"x":{"9" * 1500}}}',
        f'{{"operation":7,"timestamp":5,"x":{"[" * 1200}{"]" * 1200}}}',
        *[body for body, _ in REPAIRS],
    ]
    rows = [{"line_id": k, "topic": "operations", "received_at": ts(T0), "body": body} for k, body in enumerate(lines)]
    write_table(workdir, "raw_tuples", rows)
    valid = {r.line_id: (r.value, r.event_ms) for r in raw.parse_raw_tuples(spark, workdir).collect()}
    assert valid == {0: (70, 2**63 - 1), 1: (70, -(2**63)), 2: (7, 5), 3: (7, 5), 11: (7, 5), 12: (7, 5)}
    out = os.path.join(workdir, "out")
    repaired = {r.line_id: (r.value, r.event_ms) for r in raw.repair_quarantined_tuples(spark, workdir, out).collect()}
    assert repaired == {k + 4: want for k, (_, want) in enumerate(REPAIRS) if want}
    left = {r.line_id for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert left | set(repaired) | set(valid) == set(range(len(lines))) and len(left) + len(repaired) + len(valid) == len(lines)
    # Alerts reach both ends of BIGINT.
    ends = raw.raw_rolling_sum_alerts(spark, workdir, os.path.join(workdir, "alerts")).collect()
    least, most = -(2**63), 2**63 - 1
    assert sorted(map(tuple, ends)) == [(28, 5, 5)] * 4 + [(70, least, least), (70, most, most)]
