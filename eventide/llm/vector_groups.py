"""Near-duplicate vectors: an exact range join in metric space.

Vectors are linked when their cosine reaches a threshold, that is, when the points
they mark on the unit sphere lie within some distance.  The join never compares
vectors that the triangle inequality keeps apart or together:

1. A few vectors, chosen by hash, become *pivots*.  Every vector belongs to the *cell*
   of its nearest pivot.
2. A vector is copied to another cell only if that cell can hold a vector within
   the distance, judged by the distances to both pivots and by the cell's radius.
   Only the cell with the lower number gets the copy, so each pair meets once.
3. All vectors of a cell within half the distance of its pivot are linked with each
   other: they are counted, not compared.
4. Cells join on their own.  A cell is cut into blocks of bounded size, and the rest of
   the cell streams past each block, so a cell of any size is many small tasks.

Products are taken in single precision; those near the threshold are computed again
in double precision.  Links leave a block as a count for each vector and as few edges as keep
its groups together, never as all pairs.

Vectors that are null, zero or hold null or non-finite components are linked with
nothing, nor are vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, saved
from eventide.llm.vectors import as_matrix, is_finite, runs_of
from eventide.session import parallelism

#: Fewest and most vectors of a block, on average, and the most pivots.
BLOCK_ROWS = (2048, 65_536)
MAX_PIVOTS = 1024
_TILE = 1024
_ROUNDING = 1e-5


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as points on the unit sphere."""
    rows = as_matrix(vectors, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Cells(NamedTuple):
    """Pivots and what is known of their cells.  ``cores`` and ``rims``: numbers of blocks
    for vectors within half of ``reach`` of the pivot, and for the others."""

    pivots: np.ndarray
    reach: float
    radius: np.ndarray
    cores: np.ndarray
    rims: np.ndarray
    core_rows: np.ndarray
    core_first: np.ndarray


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))


def _is_core(distance: np.ndarray, reach: float) -> np.ndarray:
    return distance <= reach / 2 - _ROUNDING


def describe_cells(rows: DataFrame, width: int, n_rows: int, reach: float) -> Cells:
    """Choose pivots and measure their cells.  One row for each pivot reaches the driver."""
    least, most = BLOCK_ROWS
    block_rows = min(max(n_rows // (2 * parallelism(rows.sparkSession)), least), most)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(min(-(-n_rows // block_rows), MAX_PIVOTS)).toArrow()
    pivots = unit_rows(chosen["vector"].combine_chunks(), width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(unit_rows(batch["vector"], width), pivots)
            home = away.argmin(axis=1)
            away = away[np.arange(len(home)), home]
            found = pa.table({"cell": home, "core": _is_core(away, reach), "away": away, "id": batch["id"]})
            yield from found.group_by(["cell", "core"]).aggregate([("away", "max"), ("id", "min"), ("id", "count")]).to_batches()

    measured = rows.mapInArrow(measure, "cell long, core boolean, away_max double, id_min long, id_count long")
    found = measured.groupBy("cell", "core").agg(F.max("away_max").alias("away"), F.min("id_min").alias("id"), F.sum("id_count").alias("n")).collect()
    radius, n, first = np.zeros(len(pivots)), np.zeros((2, len(pivots)), np.int64), np.zeros(len(pivots), np.int64)
    for r in found:
        radius[r["cell"]] = max(radius[r["cell"]], r["away"])
        n[int(r["core"]), r["cell"]] = r["n"]
        if r["core"]:
            first[r["cell"]] = r["id"]
    rims, cores = -(-n // block_rows)
    return Cells(pivots, reach, radius, cores, rims, n[1], first)


def _place(cells: Cells, width: int):
    """Copies of each vector for the blocks that it must meet.  ``holds`` marks the block
    that it belongs to."""
    blocks = cells.cores + cells.rims
    apart = _distances(cells.pivots, cells.pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), _TILE):
                batch = whole.slice(k, _TILE)
                away = _distances(unit_rows(batch["vector"], width), cells.pivots)
                n = np.arange(len(away))
                home = away.argmin(axis=1)
                own = away[n, home]
                core = _is_core(own, cells.reach)
                spread = batch["spread"].to_numpy()
                block = np.where(core, spread % np.maximum(cells.cores[home], 1), cells.cores[home] + spread % np.maximum(cells.rims[home], 1))
                # What lies nearer to another pivot is at least this far from its cell.
                near = away**2 - own[:, None] ** 2 <= 2 * cells.reach * apart[home] + _ROUNDING
                near &= away <= cells.radius + cells.reach + _ROUNDING
                near &= np.arange(len(cells.pivots)) < home[:, None]
                # All blocks of those cells, and the lower blocks of the own one.
                first, last = np.zeros_like(away, dtype=np.int64), np.where(near, blocks, 0)
                last[n, home] = np.where(core, 0, block)
                row, cell = np.nonzero(last > first)
                times = last[row, cell]
                to = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row = np.concatenate([n, np.repeat(row, times)])
                cell, to = np.concatenate([home, np.repeat(cell, times)]), np.concatenate([block, to])
                holds = np.arange(len(row)) < len(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(to), pa.array(holds), batch["id"].take(pa.array(row)), batch["vector"].take(pa.array(row))], ["cell", "block", "holds", "id", "vector"]
                )

    return place


class Block:
    """Vectors that others are compared with.  ``group`` names a vector of the block that
    is known to be connected with each one."""

    def __init__(self, batches: list[pa.RecordBatch], cells: Cells, width: int, cosine: float):
        table = pa.Table.from_batches(batches)
        self.vectors = table["vector"].combine_chunks()
        self.ids = table["id"].to_numpy()
        self.points = unit_rows(self.vectors, width)
        self.single = self.points.astype(np.float32)
        self.lengths = pc.list_value_length(self.vectors).to_numpy()
        self.links = np.zeros(len(self.ids), dtype=np.int64)
        self.group = np.arange(len(self.ids))
        self.width, self.cosine = width, cosine
        cell, block = table["cell"][0].as_py(), table["block"][0].as_py()
        self.core = block < cells.cores[cell]
        self.core_rows, self.core_first = cells.core_rows[cell], cells.core_first[cell]

    def compare(self, ids: np.ndarray, vectors: pa.Array, own: bool = False) -> Iterator[pa.RecordBatch]:
        """Links of other vectors with this block's; ``own``: of the block's with each other."""
        points, lengths = unit_rows(vectors, self.width), pc.list_value_length(vectors).to_numpy()
        for a in range(0, len(ids), _TILE):
            some = slice(a, a + _TILE)
            product = points[some].astype(np.float32) @ self.single.T
            row, held = np.nonzero(product >= self.cosine - _ROUNDING)
            unsure = product[row, held] < self.cosine + _ROUNDING
            linked = lengths[some][row] == self.lengths[held]
            linked[unsure] &= (points[some][row[unsure]] * self.points[held[unsure]]).sum(axis=1) >= self.cosine
            if own:
                linked &= row + a != held
            row, held = row[linked], held[linked]
            if len(row):
                if not own:
                    self.links += np.bincount(held, minlength=len(self.ids))
                yield self._joined(ids[some], row, held)

    def _joined(self, ids: np.ndarray, row: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
        """One edge for each vector with links, and one more for each two groups that it joins."""
        first = np.flatnonzero(np.diff(row, prepend=-1))
        group = self.group[held]
        a, b, n = row[first], group[first], np.diff(first, append=len(row))
        joins = np.flatnonzero(np.minimum.reduceat(group, first) != np.maximum.reduceat(group, first))
        more = []
        for k in joins.tolist():
            groups = np.unique(self.group[held[first[k] : first[k] + n[k]]])
            more += [(a[k], g) for g in groups.tolist()]
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]
        if more:
            a2, b2 = np.array(more).T
            a, b, n = np.concatenate([a, a2]), np.concatenate([b, b2]), np.concatenate([n, np.zeros(len(more), np.int64)])
        return _found(ids[a], n, self.ids[b])

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.core:
            # Each is linked with the rest of its core.
            yield _found(self.ids, self.links + self.core_rows - 1, np.full(len(self.ids), self.core_first))
        else:
            yield _found(self.ids, self.links, self.ids)


def _found(ids: np.ndarray, links: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(links, pa.int64()), pa.array(others, pa.int64())], ["id", "n", "other"])


def _join(cells: Cells, width: int, cosine: float):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, key = [], None, None

        def ready() -> Iterator[pa.RecordBatch]:
            nonlocal block
            if held and block is None:
                block = Block(held, cells, width, cosine)
                if not block.core:
                    yield from block.compare(block.ids, block.vectors, own=True)

        for batch in runs_of(batches, "cell", "block", "holds"):
            at = (batch["cell"][0].as_py(), batch["block"][0].as_py())
            if at != key:
                yield from ready()
                if block:
                    yield from block.finish()
                held, block, key = [], None, at
            if batch["holds"][0].as_py():
                held.append(batch)
            else:
                yield from ready()
                if block:
                    yield from block.compare(batch["id"].to_numpy(), batch["vector"])
        yield from ready()
        if block:
            yield from block.finish()

    return join


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Per row: ``key``, ``n_links`` (other vectors with at least this ``cosine``, above 0),
    ``component_id`` (the smallest key that links reach, its own included) and
    ``kept`` (whether that is its own).  Keys are integers; rows that repeat a key
    share their links.
    """
    ids = vectors.select(F.col(key).cast("long").alias("id"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)).alias("spread"))
    rows = rows.where(is_finite("vector") & F.exists("vector", lambda x: x != 0))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not size["n"]:
        return ids.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width = size["width"]
    cells = describe_cells(rows, width, size["n"], (2 - 2 * cosine) ** 0.5)
    kind = dict(rows.dtypes)["vector"]
    placed = rows.mapInArrow(_place(cells, width), f"cell long, block long, holds boolean, id long, vector {kind}")
    blocks = placed.repartition("cell", "block").sortWithinPartitions("cell", "block", F.desc("holds"))
    found = saved(blocks.mapInArrow(_join(cells, width, cosine), "id long, n long, other long"))

    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("id != other"), "id", "other").withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return ids.join(links, "id", "left").join(groups, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
