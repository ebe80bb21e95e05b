"""Per-event trailing windows: for an event at ``t`` summarise all events with
event time in ``[t - length + 1, t]`` (same-millisecond events included).

Plan, chosen so that it stays linear and skew-proof at any density:

1. **Per-millisecond reduction.**  ``groupBy(by, ms)`` with map-side partial
   aggregation turns any number of events into at most one row per key and
   millisecond (value total and event count).  A hot source shrinks to its
   distinct milliseconds before anything is shuffled.
2. **Time buckets instead of one partition.**  An unkeyed range frame would
   run in a single task.  Each millisecond row is placed in its own bucket
   ``floor(ms / B)`` and copied into the next bucket when its influence
   ``[ms, ms + length - 1]`` crosses the boundary (``B >= length``, so at most
   one copy; the extra data is ``(length - 1) / B``).  A bucket group then holds
   at most ``B + length - 1`` rows whatever the event rate.
3. **Prefix frames, no re-scans.**  Within a bucket, ordered by time, the window
   sum is ``running_total(t) - running_total(last row <= t - length)`` and the
   first event time is the ``lead`` of that row (or the bucket's first row).
   Both use frames that start at UNBOUNDED PRECEDING, which Spark evaluates
   incrementally, so the cost is O(rows) instead of O(rows x window).
4. Rows outside their own bucket are dropped; the result is joined back to the
   events on (key, ms), or repeated by the count when only summaries are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div

DEFAULT_LENGTH_MS = 5000


def default_bucket_ms(length_ms: int) -> int:
    """Bucket width: four window lengths and at least a minute (<= 25% copies)."""
    return max(4 * length_ms, 60_000)


def millisecond_totals(
    events: DataFrame,
    by: Sequence[str] = (),
    time_col: str = "event_ms",
    value_col: str = "operation",
) -> DataFrame:
    """One row per (key, ms): ``total`` (exact BIGINT sum) and ``events`` (rows)."""
    return events.groupBy(*by, time_col).agg(
        F.sum(F.col(value_col).cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("events"),
    )


def trailing_totals(
    per_ms: DataFrame,
    length_ms: int = DEFAULT_LENGTH_MS,
    by: Sequence[str] = (),
    time_col: str = "event_ms",
    total_col: str = "total",
    bucket_ms: int | None = None,
) -> DataFrame:
    """Add the trailing-window summary to a table unique per (``by``, ``time_col``).

    Adds ``sumOfOperations``, ``beginningTimestamp`` and ``endTimestamp``; other
    columns pass through unchanged.
    """
    length = int(length_ms)
    bucket = int(bucket_ms or default_bucket_ms(length))
    if bucket < length:
        raise ValueError("bucket_ms must be at least the window length")
    t = F.col(time_col)
    own = floor_div(t, bucket)
    reach = own + floor_div(F.pmod(t, F.lit(bucket)) + F.lit(length - 1), bucket)
    copied = per_ms.withColumn("_own", own).withColumn("_bucket", F.explode(F.sequence(own, reach)))
    # Time from the bucket's start: a small number even at the ends of BIGINT, below 0 for copies.
    at = F.pmod(t, F.lit(bucket)) - (F.col("_bucket") - F.col("_own")) * bucket
    copied = copied.withColumn("_at", at).drop("_own")

    ordered = Window.partitionBy(*by, "_bucket").orderBy("_at")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stepped = copied.select(
        "*",
        F.sum(total_col).over(so_far).alias("_running"),
        F.min(time_col).over(so_far).alias("_first"),
        F.lead(time_col).over(ordered).alias("_next"),
    )
    # Copies from the previous bucket are history for this bucket's rows, so
    # they are dropped only after the expired-prefix frame has seen them.
    expired = ordered.rangeBetween(Window.unboundedPreceding, -length)
    framed = stepped.select(
        "*",
        F.last("_running").over(expired).alias("_expired_total"),
        F.last("_next").over(expired).alias("_first_kept"),
    ).where(F.col("_at") >= 0)
    return framed.select(
        *[c for c in per_ms.columns],
        (F.col("_running") - F.coalesce(F.col("_expired_total"), F.lit(0))).alias("sumOfOperations"),
        F.coalesce(F.col("_first_kept"), F.col("_first")).alias("beginningTimestamp"),
        t.alias("endTimestamp"),
    )


def trailing_summary(
    events: DataFrame,
    length_ms: int = DEFAULT_LENGTH_MS,
    by: Sequence[str] = (),
    time_col: str = "event_ms",
    value_col: str = "operation",
    keep: Sequence[str] = (),
    bucket_ms: int | None = None,
) -> DataFrame:
    """One row per event: ``keep`` columns, ``by`` keys and the window summary.

    ``events`` must already be the rows to count (see ``window_events``).
    Identical events give identical rows.
    """
    totals = trailing_totals(
        millisecond_totals(events, by, time_col, value_col),
        length_ms,
        by,
        time_col,
        bucket_ms=bucket_ms,
    ).select(*by, time_col, "sumOfOperations", "beginningTimestamp", "endTimestamp")
    rows = events.select(*dict.fromkeys([*keep, *by, time_col]))
    joined = rows.join(totals, on=[*by, time_col], how="inner")
    return joined.select(*keep, *[b for b in by if b not in keep], "sumOfOperations", "beginningTimestamp", "endTimestamp")


def repeat_by_count(df: DataFrame, count_col: str = "events") -> DataFrame:
    """Emit each row ``count_col`` times (one per event of that millisecond)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int")))).drop("_copy")


def trailing_event_summaries(
    events: DataFrame,
    length_ms: int = DEFAULT_LENGTH_MS,
    by: Sequence[str] = (),
    time_col: str = "event_ms",
    value_col: str = "operation",
    threshold: int | None = None,
    bucket_ms: int | None = None,
) -> DataFrame:
    """One summary row per event without event identity (``by`` keys and the
    three summary columns), optionally only where the sum exceeds ``threshold``.

    No join back to the events is needed: the events of one millisecond share
    one summary, so the row is repeated by their count.  The threshold is
    applied before the repeat.
    """
    totals = trailing_totals(
        millisecond_totals(events, by, time_col, value_col), length_ms, by, time_col, bucket_ms=bucket_ms
    )
    if threshold is not None:
        totals = totals.where(F.col("sumOfOperations") > threshold)
    return repeat_by_count(totals).select(*by, "sumOfOperations", "beginningTimestamp", "endTimestamp")
