"""The window aggregate: sum of values with the first and last event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(
    events: DataFrame,
    by: Sequence[str] = (),
    value_col: str = "operation",
    time_col: str = "event_ms",
) -> DataFrame:
    """One row per ``by`` group: exact 64-bit sum and least/greatest event time.

    ``min``/``max`` replace a sort, so the aggregate is partial on the map side
    and a hot group costs one combined row per task.  An empty input gives no
    rows, also when ``by`` is empty.
    """
    agg = events.groupBy(*by).agg(
        F.sum(F.col(value_col).cast("bigint")).alias("sumOfOperations"),
        F.min(time_col).alias("beginningTimestamp"),
        F.max(time_col).alias("endTimestamp"),
        F.count(F.lit(1)).alias("_events"),
    )
    return agg.where(F.col("_events") > 0).drop("_events")
