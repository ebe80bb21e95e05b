"""Merging overlapping windows into incidents.

Windows of one key overlap when the later one begins at or before the end of the earlier
one; an incident is a chain of them.  Time is cut into slots.  Each slot merges its own
windows; only its first and last incident can go on in another slot, so only those
are compared across slots.  A busy key is therefore many small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div

SLOT_MS = 3_600_000


def merge_windows(windows: DataFrame, by: Sequence[str] = (), slot_ms: int = SLOT_MS) -> DataFrame:
    """Incidents of ``windows`` (``by``, ``beginning_ms``, ``end_ms``, ``alerts``, ``peak_sum``), which end in the
    order in which they begin.  Counts are added up, the greatest sum is kept."""
    merged = [F.min("beginning_ms").alias("beginning_ms"), F.max("end_ms").alias("end_ms"), F.sum("alerts").alias("alerts"), F.max("peak_sum").alias("peak_sum")]

    def chained(rows: DataFrame, group: list[str]) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("end_ms", "beginning_ms")
        apart = F.coalesce(F.col("beginning_ms") > F.lag("end_ms").over(order), F.lit(True))
        return rows.withColumn("apart", apart.cast("int")).withColumn("chain", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    slot = [*by, "slot"]
    inner = chained(windows.withColumn("slot", floor_div("end_ms", slot_ms)), slot)
    inner = inner.withColumn("chains", F.max("chain").over(Window.partitionBy(*slot)))
    inner = inner.groupBy(*slot, "chain", "chains").agg(*merged)
    # The first and last incident of each slot may go on; at most two rows a slot.
    edge = (F.col("chain") == 1) | (F.col("chain") == F.col("chains"))
    joined = chained(inner.where(edge).drop("chain"), list(by)).groupBy(*by, "chain").agg(*merged)
    columns = [*by, "beginning_ms", "end_ms", "alerts", "peak_sum"]
    return inner.where(~edge).select(*columns).unionByName(joined.select(*columns))
