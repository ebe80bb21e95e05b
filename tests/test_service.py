"""The live service over pauses, stops and restarts."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from conftest import T0, op_rows, write_table
from eventide.plans import alerts
from eventide.schemas import SUMMARY
from eventide.streaming.service import AlertService, live_alert_service
from pyspark.errors import StreamingQueryException


def _ints(first: int, n: int) -> list[dict]:
    return [{**row, "random_int": None if row["operation"] == 3 else row["operation"]} for row in op_rows([(k, T0 + k) for k in range(first, first + n)])]


def test_service_loses_and_repeats_nothing_over_a_pause_and_a_restart(spark, workdir):
    landing, root = os.path.join(workdir, "landing"), os.path.join(workdir, "service")
    os.makedirs(landing)
    rows = op_rows([(6, T0), (7, T0 + 1000), (8, T0 + 2000), (None, T0), (9, T0 + 3000), (5, T0 + 20_000), (90, T0 + 20_001), (1, T0 + 90_000)])
    write_table(landing, "op_events", rows[:2], suffix="-0")
    write_table(landing, "int_events", _ints(0, 3), suffix="-0")
    service = AlertService(spark, landing, root)
    seen = []

    def told_to_stop() -> bool:
        """Land more once the first files are in, then stop when those are, too."""
        service.catch_up()
        seen.append(service.feed().count())
        if len(seen) == 2:
            write_table(landing, "op_events", rows[2:4], suffix="-1")
            write_table(landing, "int_events", _ints(3, 2), suffix="-1")
        return len(seen) == 4

    service.run(told_to_stop, every_s=0.2)
    assert (seen[0], seen[-1]) == (3, 5)
    closed = service.alerts().count()

    # The window of the next event reaches back over the stop.
    write_table(landing, "op_events", rows[4:], suffix="-2")
    write_table(landing, "int_events", _ints(5, 1), suffix="-2")
    again = AlertService(spark, landing, root)
    again.start()
    again.catch_up()
    again.stop()
    for k, row in enumerate(rows):
        write_table(workdir, "op_events", [row], suffix=f"-{k}")
    os.makedirs(os.path.join(workdir, "all"))
    write_table(os.path.join(workdir, "all"), "op_events", rows)
    want = Counter(map(tuple, alerts.rolling_sum_alerts(spark, os.path.join(workdir, "all")).collect()))
    assert (30, T0, T0 + 3000) in want
    assert Counter(map(tuple, again.alerts(with_open=True).collect())) == want
    assert closed <= again.alerts().count() <= sum(want.values())
    assert Counter(r.event_id for r in again.feed().collect()) == Counter(r["event_id"] for r in _ints(0, 3) + _ints(3, 2) + _ints(5, 1))


def test_files_of_closed_windows_hold_each_alert_once_after_resumes(spark, workdir):
    landing, root = os.path.join(workdir, "landing"), os.path.join(workdir, "service")
    os.makedirs(landing)
    rows = op_rows([(20 + k, T0 + 10_000 * k) for k in range(4)])
    for k, row in enumerate(rows):
        write_table(landing, "op_events", [row], suffix=f"-{k}")
        write_table(landing, "int_events", _ints(k, 1), suffix=f"-{k}")
        live_alert_service(spark, landing, root, 5000, 1000, 10)
    files = spark.read.schema(SUMMARY).option("recursiveFileLookup", "true").json(f"{root}/alerts/output")
    assert sorted(r.sumOfOperations for r in files.collect()) == [20, 21, 22]


def test_a_failing_flow_stops_the_service(spark, workdir):
    write_table(workdir, "op_events", op_rows([(5, T0)]))
    write_table(workdir, "int_events", _ints(0, 1))
    service = AlertService(spark, workdir, os.path.join(workdir, "service"))

    def break_a_flow() -> bool:
        service._queries[1].stop()
        return False

    started = time.time()
    try:
        service.run(break_a_flow, every_s=0.2)
    except RuntimeError as error:
        assert "ended by itself" in str(error)
    else:
        raise AssertionError("the service went on with one flow")
    assert not any(q.isActive for q in service._queries) and time.time() - started < 120


def test_only_the_interruption_by_a_stop_is_no_failure():
    class Flow:
        def __init__(self, message: str):
            self.message = message

        def stop(self) -> None:
            pass

        def awaitTermination(self) -> None:
            raise StreamingQueryException(self.message)

    service = AlertService(None, "", "")
    service._queries = [Flow("file permissions : java.io.InterruptedIOException: java.lang.InterruptedException")]
    service.stop()
    service._queries = [Flow("java.io.IOException: no space left")]
    with pytest.raises(StreamingQueryException):
        service.stop()
