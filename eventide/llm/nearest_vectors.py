"""Nearest neighbours by inner product, as products of vector blocks.

The vectors are cut into blocks of bounded size, and a copy of each query travels to
every block.  A task holds one block at a time, streams the queries past it and
multiplies tiles of both in 8-bit integers.  Rounding a vector
moves an inner product by a bounded amount, so each pair gets a range that holds
its exact product.  Pairs whose range ends below the best already found are
dropped; the rest are computed again in double precision and pushed on a heap
for each query.  The heaps of all blocks are merged at the end, so the result is
exact.

Vectors that are null, zero, or hold null or non-finite components take no part,
nor do vectors of another length than the query's.  Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.vectors import runs_of
from eventide.session import parallelism

#: Components of all vectors of a block, on average at most, and the edges of a tile.
BLOCK_COMPONENTS = 1 << 22
_TILE_QUERIES, _TILE_ROWS = 512, 4096

_FOUND = "query_id long, vec_id long, score double"


class Rounded(NamedTuple):
    """Vectors with their 8-bit form: ``exact`` is ``codes * step`` up to half a step."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    step: np.ndarray
    norm: np.ndarray  # sum of the absolute components

    def part(self, at: slice) -> Rounded:
        return Rounded(*(x[at] for x in self))


def usable(ids: pa.Array, vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components of the vectors that can be compared."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False)
    values = pc.fill_null(vectors.filter(fits).flatten().cast(pa.float64()), float("nan"))
    matrix = values.to_numpy(zero_copy_only=False).reshape(-1, length)
    good = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return ids.filter(fits).to_numpy()[good], matrix[good]


def rounded(ids: np.ndarray, exact: np.ndarray) -> Rounded:
    step = np.abs(exact).max(axis=1, initial=0) / 127
    codes = np.rint(exact / np.where(step, step, 1)[:, None]).astype(np.int8)
    return Rounded(ids, exact, codes, step, np.abs(exact).sum(axis=1))


def _upper_and_lower(queries: Rounded, rows: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of a tile."""
    # Sums of products of 8-bit integers are exact in float32 up to 1,040 components.
    kind = np.float32 if queries.codes.shape[1] <= 1040 else np.float64
    product = (queries.codes.astype(kind) @ rows.codes.astype(kind).T) * queries.step[:, None] * rows.step
    # x.y - x'.y' = x.(y - y') + (x - x').y', and |y'| <= |y| + half a step each.
    slack = queries.norm[:, None] * rows.step / 2 + queries.step[:, None] / 2 * (rows.norm + rows.step / 2 * rows.codes.shape[1])
    slack = slack * (1 + 1e-6) + np.abs(product) * 1e-6
    return product + slack, product - slack


class Heaps:
    """The ``k`` nearest rows seen so far by each query of a block."""

    def __init__(self, queries: Rounded, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.least = np.full(len(queries.ids), -np.inf)

    def add(self, rows: Rounded) -> None:
        for a in range(0, len(self.queries.ids), _TILE_QUERIES):
            queries = self.queries.part(slice(a, a + _TILE_QUERIES))
            upper, lower = _upper_and_lower(queries, rows)
            least = self.least[a : a + _TILE_QUERIES]
            if lower.shape[1] > self.k:  # one more row than wanted: the query itself may be among them
                least = np.maximum(least, np.partition(lower, -self.k - 1, axis=1)[:, -self.k - 1])
            for q in np.flatnonzero((upper >= least[:, None]).any(axis=1)):
                near = np.flatnonzero((upper[q] >= least[q]) & (rows.ids != queries.ids[q]))
                score = (rows.exact[near] * queries.exact[q]).sum(axis=1)
                best = np.lexsort((rows.ids[near], -score))[: self.k]
                self.push(a + q, score[best].tolist(), rows.ids[near[best]].tolist())

    def push(self, q: int, scores: list[float], ids: list[int]) -> None:
        heap = self.heaps[q]
        for found in zip(scores, (-i for i in ids)):
            if len(heap) < self.k:
                heapq.heappush(heap, found)
            elif found > heap[0]:
                heapq.heapreplace(heap, found)
        if len(heap) == self.k:
            self.least[q] = heap[0][0]

    def found(self) -> pa.RecordBatch:
        rows = [(int(q), -i, s) for q, heap in zip(self.queries.ids, self.heaps) for s, i in heap]
        columns = list(zip(*rows)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def _search(k: int):
    """Queries of a block, which come after its rows, with their nearest rows of it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, key = [], None, None
        for batch in runs_of(batches, "length", "block", "asks"):
            at = (batch["length"][0].as_py(), batch["block"][0].as_py())
            if at != key:
                held, rows, key = [], None, at
            found = usable(batch["id"], batch["vector"], at[0])
            if not batch["asks"][0].as_py():
                held.append(found)
            elif held:
                rows = rows or rounded(*map(np.concatenate, zip(*held)))
                heaps = Heaps(rounded(*found), k)
                for a in range(0, len(rows.ids), _TILE_ROWS):
                    heaps.add(rows.part(slice(a, a + _TILE_ROWS)))
                yield heaps.found()

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    rows nearest to each row that ``is_query`` marks; all rows but itself are
    candidates.  Keys are integers; rows without one take no part."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length"), is_query.alias("asks"))
    rows = rows.where("id is not null and length > 0")
    n, components = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("length").cast("long")), F.lit(0))).first()
    blocks = max(components // BLOCK_COMPONENTS + 1, min(parallelism(vectors.sparkSession), n // _TILE_ROWS))

    held = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("asks", F.lit(False))
    asked = rows.where("asks").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    placed = held.unionByName(asked).repartition("length", "block").sortWithinPartitions("length", "block", "asks")
    found = placed.mapInArrow(_search(k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
