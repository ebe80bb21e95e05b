"""The arrival-order lateness rule on stored events.

An event is late when its event time is below ``M - lag``, where ``M`` is the
greatest event time among events that arrived *strictly* before it (arrival
order is ``received_at`` then ``event_id``; rows equal in both arrive
together).  With no earlier event it is on time.

``M`` is a running maximum over the whole arrival order, which naively runs in
one task.  It is computed as a parallel prefix scan instead:

1. A small sample of arrival keys gives *borders* that cut the arrival order into
   ranges of about equal size, however the arrivals are spread over time.
2. Every border is a range of its own between its neighbours.  Its rows all arrived
   together and need not see each other, so a key with a large share of the
   rows (which the sample surely holds) is dealt over many tasks.
3. The rows are shuffled once, by range.  There a window ordered by arrival gives the
   maximum of earlier rows, and a second one over the arrival key (same shuffle and
   sort) removes rows that arrived together with the current one.
4. The greatest event time of each range, a table of bounded size, gives by a running
   maximum what every range has before it.  A caller that stores the shuffled rows has
   it read from them, so that no row's range is searched for twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import parallelism

ARRIVAL_ORDER = ("received_at", "event_id")
_LONG_MIN = -(2**63)
#: Sampled rows for each range, and tasks that the rows of one border are dealt over.
_SAMPLE = 32
_DEALT = 64


def _passed(rows: DataFrame, borders: np.ndarray, key: Sequence[Column]) -> DataFrame:
    """Add ``_passed``: how many of the sorted ``borders`` (pairs) lie at or below ``key``.

    A binary search with one column for each halving.  Spark compiles these; it would
    interpret a higher-order function, at about ten times the cost."""
    first, second = (F.lit(np.ascontiguousarray(borders[:, k])) for k in range(2))
    passed = F.col("_passed")
    rows = rows.withColumn("_passed", F.lit(0))
    for size in (1 << k for k in reversed(range(len(borders).bit_length()))):
        place = passed + size - 1  # past the last border it gives null, which passes nothing
        below = (F.get(first, place) < key[0]) | ((F.get(first, place) == key[0]) & (F.get(second, place) <= key[1]))
        rows = rows.withColumn("_passed", F.when(below, passed + size).otherwise(passed))
    return rows


def with_arrival_range(events: DataFrame, arrival: Sequence[str], ranges: int, n: int) -> DataFrame:
    """Add ``_range``, ascending in arrival order.  Odd ranges hold one arrival key."""
    key = [F.unix_micros(arrival[0]), F.col(arrival[1]).cast("long")]
    share = min(1.0, ranges * _SAMPLE / n)
    sample = events.select(key[0].alias("first"), key[1].alias("second")).sample(fraction=share, seed=7).toArrow()
    if not sample.num_rows:
        return events.withColumn("_range", F.lit(0))
    keys = np.column_stack([c.to_numpy() for c in sample.columns])
    keys = keys[np.lexsort(keys.T[::-1])]
    found = np.unique(keys[:: max(1, len(keys) // ranges)], axis=0)
    last = F.col("_passed") - 1
    first, second = (F.get(F.lit(np.ascontiguousarray(found[:, k])), last) for k in range(2))
    on_border = (first == key[0]) & (second == key[1])
    placed = _passed(events, found, key).withColumn("_range", F.when(on_border, 2 * last + 1).otherwise(2 * last + 2))
    return placed.drop("_passed")


def with_prior_max(
    events: DataFrame,
    time_col: str = "event_ms",
    arrival: Sequence[str] = ARRIVAL_ORDER,
    seed_ms: int | None = None,
    out_col: str = "prior_max_ms",
    rows_per_range: int = 1_000_000,
    max_ranges: int = 20_000,
    min_ranges: int | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out_col``: greatest ``time_col`` among rows arriving strictly earlier.

    ``seed_ms`` is the maximum carried in from earlier input (a stream's
    previous micro-batches); it counts as arriving before every row here.
    ``store`` persists the shuffled rows, for callers that read the result more than
    once; they also release it.
    """
    n = events.count()
    if not n:
        return events.withColumn(out_col, F.lit(seed_ms).cast("bigint"))
    least = min_ranges or 4 * parallelism(events.sparkSession)
    cut = with_arrival_range(events, arrival, min(max(n // rows_per_range, least), max_ranges), n)

    dealt = F.when(F.col("_range") % 2 == 1, F.monotonically_increasing_id() % _DEALT).otherwise(0)
    in_range = Window.partitionBy("_range", "_dealt").orderBy(*arrival)
    earlier = F.max(time_col).over(in_range.rowsBetween(Window.unboundedPreceding, -1))
    together = Window.partitionBy("_range", "_dealt", *arrival)
    stepped = cut.withColumn("_dealt", dealt).withColumn("_earlier", F.coalesce(earlier, F.lit(_LONG_MIN)))
    stepped = stepped.select(*events.columns, "_range", F.min("_earlier").over(together).alias("_earlier"))
    if store:
        cut = stepped = store(stepped)

    greatest = cut.groupBy("_range").agg(F.max(time_col).alias("m")).toArrow()
    places, seed = greatest["_range"].to_numpy(), _LONG_MIN if seed_ms is None else seed_ms
    before = np.full(int(places.max()) + 2, seed, dtype=np.int64)
    before[places + 1] = np.maximum(seed, greatest["m"].fill_null(_LONG_MIN).to_numpy())
    before = np.maximum.accumulate(before)

    known = F.greatest("_earlier", F.get(F.lit(before), F.col("_range")))
    return stepped.select(*events.columns, F.nullif(known, F.lit(_LONG_MIN)).alias(out_col))


def mark_late(
    events: DataFrame,
    lag_ms: int = 1000,
    time_col: str = "event_ms",
    arrival: Sequence[str] = ARRIVAL_ORDER,
    seed_ms: int | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``watermark_ms`` (``M - lag``, null with no earlier event) and
    ``is_late`` (event time strictly below the watermark).  ``store`` as in
    :func:`with_prior_max`."""
    scanned = with_prior_max(events, time_col, arrival, seed_ms, store=store)
    watermark = F.col("prior_max_ms") - F.lit(lag_ms)
    return (
        scanned.withColumn("watermark_ms", watermark)
        .withColumn("is_late", F.coalesce(F.col(time_col) < watermark, F.lit(False)))
        .drop("prior_max_ms")
    )


def drop_late(events: DataFrame, lag_ms: int = 1000, time_col: str = "event_ms") -> DataFrame:
    """The on-time events, columns unchanged."""
    cols = events.columns
    return mark_late(events, lag_ms, time_col).where(~F.col("is_late")).select(*cols)
