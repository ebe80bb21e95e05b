"""The trailing-window alert stream on Spark's own stateful operators.

This is the stock deployment of the flagship: lateness is whatever Spark's
watermark decides (``max event time of earlier micro-batches - lag``, moved
once per batch), and windows are released when that watermark passes them.
Range frames are not allowed on streams, so the per-event window is built
from time windows:

1. ``groupBy(window(event_time, 1 ms))`` reduces events to one row per key and
   millisecond (value total and count); Spark drops rows behind its watermark.
2. A chained ``groupBy(window(..., 2L, L))`` packs those rows into windows of
   two lengths sliding by one length; a pack holds at most ``2L`` entries
   whatever the event rate.
3. A stateless ``mapInPandas`` computes, for the entries in the second half of
   each pack (whose whole trailing window lies inside the pack), the window sum
   and first event time with prefix sums and a binary search, and repeats each
   row by its event count.  Every millisecond is owned by exactly one pack.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.event_time import with_event_time
from eventide.operators.filters import window_events


def _summary_schema(by: Sequence[str], key_types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, key_types[k]) for k in by]
        + [
            T.StructField("sumOfOperations", T.LongType()),
            T.StructField("beginningTimestamp", T.LongType()),
            T.StructField("endTimestamp", T.LongType()),
        ]
    )


def _pack_summaries(length_ms: int, by: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                entries = sorted(getattr(row, "entries"), key=lambda e: e["t"])
                t = np.fromiter((e["t"] for e in entries), dtype=np.int64, count=len(entries))
                total = np.fromiter((e["total"] for e in entries), dtype=np.int64, count=len(entries))
                count = np.fromiter((e["events"] for e in entries), dtype=np.int64, count=len(entries))
                running = np.concatenate([[0], np.cumsum(total)])
                first = np.searchsorted(t, t - (length_ms - 1), side="left")
                owned = t >= getattr(row, "pack_start") + length_ms
                sums = running[1:] - running[first]
                frame = pd.DataFrame(
                    {
                        "sumOfOperations": np.repeat(sums[owned], count[owned]),
                        "beginningTimestamp": np.repeat(t[first][owned], count[owned]),
                        "endTimestamp": np.repeat(t[owned], count[owned]),
                    }
                )
                for i, k in enumerate(by):
                    frame.insert(i, k, getattr(row, k))
                out.append(frame)
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def stock_trailing_summaries(
    events: DataFrame,
    length_ms: int = 5000,
    lag_ms: int = 1000,
    by: Sequence[str] = (),
    threshold: int | None = None,
) -> DataFrame:
    """Per-event trailing summaries of a streaming DataFrame, with Spark's
    batch-wise watermark deciding lateness and release (append mode)."""
    timed = with_event_time(window_events(events), "event_ms", lag_ms)
    per_ms = timed.groupBy(*by, F.window("event_time", "1 millisecond").alias("ms")).agg(
        F.sum(F.col("operation").cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("events"),
    )
    per_ms = per_ms.select(
        *by,
        F.window_time("ms").alias("ms_time"),
        F.unix_millis(F.col("ms.start")).alias("t"),
        "total",
        "events",
    )
    packs = per_ms.groupBy(
        *by, F.window("ms_time", f"{2 * length_ms} milliseconds", f"{length_ms} milliseconds").alias("pack")
    ).agg(F.collect_list(F.struct("t", "total", "events")).alias("entries"))
    packs = packs.select(*by, F.unix_millis(F.col("pack.start")).alias("pack_start"), "entries")
    key_types = {f.name: f.dataType for f in events.schema.fields}
    out = packs.mapInPandas(_pack_summaries(length_ms, by), _summary_schema(by, key_types))
    if threshold is not None:
        out = out.where(F.col("sumOfOperations") > threshold)
    return out
