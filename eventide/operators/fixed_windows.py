"""Tumbling and hopping windows ``[s, s + length)`` over epoch milliseconds.

Window starts are exact BIGINT arithmetic (multiples of the slide), so there
is no time-zone or timestamp-precision question.  The aggregate is a plain
``groupBy`` with map-side partial aggregation: a hot key or a dense window
costs one combined row per task before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import floor_to


def assign_windows(
    events: DataFrame,
    length_ms: int,
    slide_ms: int | None = None,
    time_col: str = "event_ms",
    start_col: str = "window_start",
) -> DataFrame:
    """Add ``start_col``: one row per (event, window containing it)."""
    slide = int(slide_ms or length_ms)
    length = int(length_ms)
    t = F.col(time_col)
    last_start = floor_to(t, slide)
    if slide == length:
        return events.withColumn(start_col, last_start)
    # Windows containing t start at last_start, last_start - slide, ... while
    # start + length > t.
    copies = -(-length // slide)
    starts = F.sequence(F.lit(0), F.lit(copies - 1))
    out = events.withColumn("_k", F.explode(starts)).withColumn(start_col, last_start - F.col("_k") * slide)
    return out.where(F.col(start_col) + length > t).drop("_k")


def window_partials(
    events: DataFrame,
    length_ms: int,
    slide_ms: int | None = None,
    by: Sequence[str] = (),
    time_col: str = "event_ms",
    value_col: str = "operation",
) -> DataFrame:
    """Per (``by``, window) partial summary, mergeable with :func:`merge_partials`.

    Hopping windows share panes: events are combined once for each stretch of time that lies
    whole in every window it touches, and only these few rows are copied into the windows.
    """
    pane = math.gcd(int(length_ms), int(slide_ms or length_ms))
    panes = assign_windows(events, pane, time_col=time_col, start_col="window_start").groupBy(*by, "window_start").agg(
        F.sum(F.col(value_col).cast("bigint")).alias("sumOfOperations"),
        F.min(time_col).alias("beginningTimestamp"),
        F.max(time_col).alias("endTimestamp"),
    )
    if int(slide_ms or length_ms) == int(length_ms):
        return panes
    copied = assign_windows(panes.withColumnRenamed("window_start", "_pane"), length_ms, slide_ms, time_col="_pane")
    return merge_partials(copied, by)


def merge_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine several partial summaries of the same windows into one."""
    return partials.groupBy(*by, "window_start").agg(
        F.sum("sumOfOperations").alias("sumOfOperations"),
        F.min("beginningTimestamp").alias("beginningTimestamp"),
        F.max("endTimestamp").alias("endTimestamp"),
    )


def fixed_summary(
    events: DataFrame,
    length_ms: int = 5000,
    slide_ms: int | None = None,
    by: Sequence[str] = (),
    time_col: str = "event_ms",
    value_col: str = "operation",
) -> DataFrame:
    """Tumbling (no slide) or hopping windows: one row per non-empty window with
    ``window_start``, the exact sum and the observed first and last event time."""
    out = window_partials(events, length_ms, slide_ms, by, time_col, value_col)
    return out.select(*by, "window_start", "sumOfOperations", "beginningTimestamp", "endTimestamp")
