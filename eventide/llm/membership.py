"""Filters that say whether a 64-bit key may be in a table.

They keep rows that surely have no partner out of a shuffle.  A filter takes 2 to 4
bytes a key, so that it lets one other key in a hundred through at any number of
keys.  From 2^24 keys on it stays at 32 MB, which every task can hold; then it lets
more rows through and the join that follows does more work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import saved_meanwhile

LEAST_BITS, MOST_BITS = 20, 28
BITS_A_KEY = 16


def filter_bits(keys: int) -> int:
    """The binary logarithm of the filter's size in bits."""
    return min(max((keys * BITS_A_KEY - 1).bit_length(), LEAST_BITS), MOST_BITS)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The filter of a BIGINT column whose values are spread evenly (hashes).
    Every key sets two of its bits."""
    with saved_meanwhile(keys.select(F.col(column).alias("key"))) as held:
        bits = filter_bits(held.count())
        spots = F.array(F.shiftrightunsigned("key", 64 - bits), F.shiftrightunsigned("key", 8) % (1 << bits))
        spot = F.col("spot")
        words = held.select(F.explode(spots).alias("spot")).select(F.shiftright(spot, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int")).alias("bit"))
        found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), dtype=np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def may_hold(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    keys, size = keys.view(np.uint64), len(found) * 64
    held = np.ones(len(keys), dtype=bool)
    for spot in (keys >> np.uint64(65 - size.bit_length()), keys >> np.uint64(8) & np.uint64(size - 1)):
        held &= (found[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63)).astype(np.int64)) & 1 == 1
    return held


def perhaps_in(keys: DataFrame, column: str, of: Column) -> Column:
    """Whether the integer ``of`` may be in a column of ``keys``; false is certain."""
    found = keys.sparkSession.sparkContext.broadcast(key_filter(keys.select(F.xxhash64(F.col(column).cast("long")).alias("key")), "key"))

    @F.arrow_udf("boolean")
    def held(hashes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in hashes:
            yield pa.array(may_hold(found.value, some.to_numpy(zero_copy_only=False)))

    return held(F.xxhash64(of.cast("long")))


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose key is not in ``keys``.  Only those that may be are shuffled."""
    perhaps = perhaps_in(keys, column, F.col(column))
    return rows.where(~perhaps).union(rows.where(perhaps).join(keys.select(column), column, "left_anti").select(rows.columns))
