"""Seeded generators: stable values whatever the partitioning."""

from __future__ import annotations

from eventide.operators.observe import observe_stage
from eventide.sources.generate import generate_events, request_sequence
from eventide.sinks.files import preview


def test_generated_values_are_seeded_and_partition_independent(spark):
    one = generate_events(spark, 10_000, seed=42, partitions=1).orderBy("timestamp").collect()
    many = generate_events(spark, 10_000, seed=42, partitions=7).orderBy("timestamp").collect()
    assert one == many
    values = [r.operation for r in one]
    assert values[:8] == [35, 68, 95, 26, 47, 48, 33, 7]
    assert values.count(0) == 107 and sum(values) == 493_116
    assert one[1].timestamp - one[0].timestamp == 1000
    renamed = generate_events(spark, 3, value_col="randomInt")
    assert renamed.columns == ["randomInt", "timestamp"]


def test_request_sequence_and_preview(spark):
    reqs = request_sequence(spark, 50, start=5)
    assert [r.n for r in preview(reqs, 3, order_by=("n",)).collect()] == [5, 6, 7]


def test_observe_stage_counts_in_the_same_job(spark):
    df, obs = observe_stage(spark.range(100), "range_rows")
    df.where("id % 2 = 0").write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == 100
