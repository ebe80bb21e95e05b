"""Curated tables: quarantine, merge by key, and idempotent re-runs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import T0, op_rows, write_table
from eventide.plans import tables, windows


def _rows():
    rows = op_rows([(5, T0), (7, T0 + 1000), (None, T0 + 2000), (3, None), (9, T0 + 70_000)])
    rows.append(dict(rows[0]))  # a file landed twice: identical copy
    return rows


def test_ingest_quarantines_merges_and_reruns_unchanged(spark, workdir):
    os.makedirs(os.path.join(workdir, "a"))
    os.makedirs(os.path.join(workdir, "b"))
    first = write_table(os.path.join(workdir, "a"), "op_events", _rows())
    out = os.path.join(workdir, "curated")
    table = tables.ingest_operations(spark, first, output_dir=out)
    got = {r.event_id: r.deliveries for r in table.collect()}
    assert got == {1000: 2, 1001: 1, 1004: 1}
    assert {r.reason for r in tables.operations_quarantine(spark, out).collect()} == {"operation", "event_ms"}
    again = tables.ingest_operations(spark, first, output_dir=out)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, table.collect()))

    # A later landing: a redelivery of event 1000 and a new event.
    later = _rows()
    redelivery = dict(later[0], attempt=2, received_at=later[-2]["received_at"].replace(year=2030))
    fresh = dict(later[1], event_id=2000, received_at=redelivery["received_at"])
    second = write_table(os.path.join(workdir, "b"), "op_events", later + [redelivery, fresh])
    merged = {r.event_id: (r.deliveries, r.first_received_at) for r in tables.ingest_operations(spark, second, output_dir=out).collect()}
    assert merged[1000][0] == 3 and merged[2000][0] == 1 and merged[1001][0] == 1
    assert merged[1000][1] == table.where("event_id = 1000").first().first_received_at


def test_upsert_converges_to_batch_summary_and_reruns_unchanged(spark, workdir):
    day = 86_400_000
    rows = op_rows([(5, T0), (7, T0 + 10), (9, T0 + 61_000)], arrival=[T0, T0 + day, T0 + 2 * day])
    folder = write_table(workdir, "op_events", rows)
    out = os.path.join(workdir, "upsert")
    first = Counter(map(tuple, tables.tumbling_summary_upsert(spark, folder, output_dir=out).collect()))
    want = Counter(map(tuple, windows.tumbling_summary_by_source(spark, folder).collect()))
    assert first == want
    assert len(tables.applied_days(spark, f"{out}/summary")) == 3
    again = Counter(map(tuple, tables.tumbling_summary_upsert(spark, folder, output_dir=out).collect()))
    assert again == want
    assert len(tables.applied_days(spark, f"{out}/summary")) == 3


def test_rows_that_land_later_on_an_applied_day_count(spark, workdir):
    a, b, out = (os.path.join(workdir, x) for x in ("a", "b", "out"))
    os.makedirs(a)
    os.makedirs(b)
    rows = op_rows([(5, T0), (6, T0 + 10)])
    later = [dict(rows[0], event_id=1, operation=100, received_at=rows[0]["received_at"]), dict(rows[1])]
    write_table(a, "op_events", rows)
    write_table(b, "op_events", rows + later)
    tables.tumbling_summary_upsert(spark, a, output_dir=out)
    assert [r.sumOfOperations for r in tables.tumbling_summary_upsert(spark, b, output_dir=out).collect()] == [117]
    tables.ingest_operations(spark, a, output_dir=out)
    got = {r.event_id: r.deliveries for r in tables.ingest_operations(spark, b, output_dir=out).collect()}
    assert got == {1000: 1, 1001: 2, 1: 1}


def test_empty_and_all_rejected_input_give_an_empty_table(spark, workdir):
    for name, rows in (("none", []), ("rejected", op_rows([(None, T0), (3, None)]))):
        folder = os.path.join(workdir, name)
        os.makedirs(folder)
        write_table(folder, "op_events", rows)
        out = os.path.join(folder, "out")
        assert tables.ingest_operations(spark, folder, output_dir=out).count() == 0
        assert tables.operations_quarantine(spark, out).count() == len(rows)


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0, 1)])
def test_a_day_that_lands_in_parts_equals_one_that_lands_at_once(spark, workdir, order):
    rows = op_rows([(5, T0), (7, T0 + 10), (None, T0), (9, T0 + 61_000), (4, T0 + 61_001)])
    rows.append(dict(rows[4]))
    parts = [os.path.join(workdir, x) for x in ("a", "b", "all")]
    for folder, own in zip(parts, (rows[:3], rows[3:], rows)):
        os.makedirs(folder)
        write_table(folder, "op_events", own)
    for job in (tables.ingest_operations, tables.tumbling_summary_upsert):
        out = os.path.join(workdir, job.__name__)
        landed = [job(spark, parts[k], output_dir=out) for k in order][-1]
        assert Counter(map(tuple, landed.collect())) == Counter(map(tuple, job(spark, parts[2]).collect()))
    assert tables.operations_quarantine(spark, os.path.join(workdir, "ingest_operations")).count() == 1
