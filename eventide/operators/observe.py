"""Per-stage row counts computed on the executors while a job runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_stage(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach a row counter (plus optional ``metrics``) to ``df``.

    Returns the observed DataFrame and its ``Observation``; after an action
    over the observed DataFrame, ``observation.get["rows"]`` holds the count.
    The counter rides along in the same job -- no extra pass over the data.
    On a streaming DataFrame use a named metric and read it from the query's
    progress (``observedMetrics``) instead.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), *metrics), observation
