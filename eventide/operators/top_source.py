"""Who leads a trailing window: of all keys with events in it, the one with the greatest sum.

Time is cut into slots.  A slot holds its events, one row per key and millisecond, those
before it that still lie in its windows, and the windows that end in it.  Each slot is read
once in order of time, while a helper keeps the sum of every key in the current window.
So an event is shuffled twice at most for every slot that it reaches, however many
windows hold it, and no more than one window's events are held at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.columns import floor_div

SLOT_MS = 2**16


class Leader:
    """The sums of all keys in a window that moves on, and the greatest of them."""

    def __init__(self, length: int):
        self.length = length
        self.held: deque[tuple[int, int | None, int]] = deque()
        self.sums: dict[int | None, int] = {}
        self.ranked: list[tuple[int, bool, int | None]] = []  # also holds former sums

    def _rank(self, key: int | None) -> None:
        heappush(self.ranked, (-self.sums[key], key is None, key))
        if len(self.ranked) > 1000 + 4 * len(self.sums):
            self.ranked = [(-total, k is None, k) for k, total in self.sums.items()]
            heapify(self.ranked)

    def move_to(self, at: int) -> None:
        while self.held and self.held[0][0] <= at - self.length:
            _, key, gone = self.held.popleft()
            self.sums[key] -= gone
            if self.sums[key]:
                self._rank(key)
            else:
                del self.sums[key]

    def add(self, at: int, key: int | None, total: int) -> None:
        self.held.append((at, key, total))
        self.sums[key] = self.sums.get(key, 0) + total
        self._rank(key)

    def top(self) -> tuple[int | None, int]:
        while self.sums.get(self.ranked[0][2]) != -self.ranked[0][0]:
            heappop(self.ranked)
        return self.ranked[0][2], -self.ranked[0][0]


def _slot_of(time: Column, slot_ms: int) -> list[Column]:
    return [floor_div(time, slot_ms).alias("slot"), F.pmod(time, F.lit(slot_ms)).cast("int").alias("at")]


def _lead(length: int, schema: StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = schema.names

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leader = None, Leader(length)
        for batch in batches:
            asked, found = [], []
            for row, (slot, at, key, total) in enumerate(zip(*(batch[c].to_pylist() for c in ("slot", "at", "key", "total")))):
                if slot != current:
                    current, leader = slot, Leader(length)
                leader.move_to(at)
                if total is not None:
                    leader.add(at, key, total)
                elif leader.sums:
                    asked.append(row)
                    found.append((len(leader.sums), *leader.top()))
            windows = batch["window"].take(pa.array(asked, pa.int64())).flatten()
            columns = [pa.array([f[k] for f in found], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*windows, *columns], names)

    return lead


def top_of_windows(
    windows: DataFrame,
    events: DataFrame,
    length_ms: int,
    key: str = "source_id",
    time_col: str = "event_ms",
    value_col: str = "operation",
    end_col: str = "endTimestamp",
    slot_ms: int = SLOT_MS,
) -> DataFrame:
    """``windows`` with ``keys``, the number of keys with events in the ``length_ms`` up to
    ``end_col``, ``top_key``, the one with the greatest sum, of equal ones the least, and
    ``top_sum``.

    Keys are integers and values must be positive; rows without time must be gone from
    ``events``, and windows without events are left out.
    """
    length = int(length_ms)
    totals = events.groupBy(F.col(key).cast("long").alias("key"), F.col(time_col).alias("time")).agg(F.sum(F.col(value_col).cast("bigint")).alias("total"))
    own = totals.select("key", "total", *_slot_of(F.col("time"), slot_ms))
    later = F.explode(F.sequence(F.lit(0), F.floor((F.col("at") + length - 1) / slot_ms).cast("int"))).alias("later")
    held = own.select("key", "total", "slot", "at", later).select("key", "total", (F.col("slot") + F.col("later")).alias("slot"), (F.col("at") - F.col("later") * slot_ms).alias("at"))
    ends = windows.where(F.col(end_col).isNotNull()).select(F.struct(*windows.columns).alias("window"), *_slot_of(F.col(end_col), slot_ms))
    # At equal times events come before the windows that end with them.
    in_order = held.unionByName(ends, allowMissingColumns=True).repartition("slot").sortWithinPartitions("slot", "at", F.col("total").isNull())
    schema = StructType([*windows.schema.fields, *(StructField(c, LongType()) for c in ("keys", "top_key", "top_sum"))])
    return in_order.mapInArrow(_lead(length, schema), schema)
