"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

from eventide.operators.filters import window_events
from eventide.operators.fixed_windows import fixed_summary
from eventide.operators.lateness import mark_late
from eventide.operators.trailing import trailing_event_summaries
from eventide.plans import delivery
from eventide.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _events(spark, data_dir):
    return window_events(read_table(spark, os.path.join(data_dir, "sf0.001"), "op_events"))


def test_trailing_window_combines_before_shuffling(spark, data_dir):
    plan = _plan(trailing_event_summaries(_events(spark, data_dir), 5000, by=("source_id",), threshold=10))
    assert "partial_sum" in plan and "partial_count" in plan
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # Both window passes share one exchange and one sort.
    assert len(re.findall(r"Exchange hashpartitioning\(source_id#\d+L, _bucket", plan)) == 1


def test_trailing_window_shuffles_only_what_its_frames_read(spark, data_dir):
    summaries = trailing_event_summaries(_events(spark, data_dir), 5000, by=("source_id",), threshold=10)
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = summaries._jdf.queryExecution().explainString(formatted)
    [shuffled] = re.findall(r"Exchange\nInput \[\d+\]: \[(.*_bucket.*)\]", plan)
    assert set(re.findall(r"(\w+)#", shuffled)) == {"source_id", "event_ms", "total", "events", "_bucket", "_at"}


def test_fixed_windows_are_partial_aggregates(spark, data_dir):
    plan = _plan(fixed_summary(_events(spark, data_dir), 3_600_000, 900_000, by=("source_id",)))
    assert "partial_sum" in plan and "partial_min" in plan and "partial_max" in plan
    assert "Window" not in plan and "SinglePartition" not in plan


def test_lateness_shuffles_rows_once(spark, data_dir):
    plan = _plan(mark_late(_events(spark, data_dir), 1000))
    assert plan.count("Exchange hashpartitioning(_range") == 1
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_copies_collapse_map_side(spark, data_dir):
    plan = _plan(delivery.dedupe_deliveries(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan and "partial_max" in plan
