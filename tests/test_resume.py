"""Streams over tables stored as folders, and streams that go on after a flush."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import T0, op_rows, write_table
from eventide.plans import windows
from eventide.streaming import jobs


def test_a_folder_of_part_files_reads_as_one_table(spark, workdir):
    rows = op_rows([(5, T0), (7, T0 + 1), (9, T0 + 6000)])
    table = os.path.join(workdir, "op_events.parquet")
    os.makedirs(table)
    for k, row in enumerate(rows):
        write_table(table, "op_events", [row], suffix=f"-{k}")
    write_table(workdir, "op_events", op_rows([(50, T0)]), suffix="_old")  # another table
    got = Counter(map(tuple, jobs.tumbling_summary_stream(spark, workdir).collect()))
    assert got == Counter(map(tuple, windows.tumbling_summary(spark, workdir).collect()))


@pytest.mark.parametrize("job", [jobs.tumbling_summary_stream, jobs.trailing_summary_stream, jobs.hopping_summary_stream])
def test_later_events_reach_windows_that_an_earlier_call_had_flushed(spark, workdir, job):
    rows = op_rows([(5, T0), (7, T0 + 300), (8, T0 + 900)])
    write_table(workdir, "op_events", rows[:1], suffix="-0")
    root = os.path.join(workdir, "stream")
    job(spark, workdir, root=root)
    write_table(workdir, "op_events", rows[1:], suffix="-1")
    resumed = Counter(map(tuple, job(spark, workdir, root=root).collect()))
    assert resumed == Counter(map(tuple, job(spark, workdir).collect()))
