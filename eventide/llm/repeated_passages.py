"""Removal of passages that stand elsewhere too.

A byte is removed if it lies in a string of ``length`` bytes that also starts at
any other place, in the same text or another; strings are judged on the input.
The result equals that of a suffix array over the whole corpus, in which such
strings are neighbours with a long common prefix.  Sorting every suffix would
move many times the corpus, so most suffixes are settled before the sort:

1. Each window of ``length`` bytes picks an *anchor* in it, the byte string of
   ``_ANCHOR`` bytes with the least hash.  Equal windows pick equal anchors, and
   the windows of one anchor follow each other, so an anchor with its windows is
   a *block* of text.  Blocks whose anchor is found nowhere else are done.
2. A block that stands elsewhere as a whole repeats in all of its windows.
3. What is left are the ends of repeated passages.  Windows in them that hold
   some shorter string found nowhere else are done.  The other suffixes are
   sorted: Spark samples splitters and range-partitions them by their leading
   bytes, every partition is sorted, and neighbours that agree in ``length``
   bytes are repeats.  Equal suffixes never part at a splitter.

Strings longer than eight bytes are compared by 64-bit hashes.  Null and empty
texts, and texts shorter than ``length``, keep all they have.  Keys must be
unique integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import saved, saved_meanwhile
from eventide.llm.membership import key_filter, may_hold, perhaps_in
from eventide.llm.text import Texts, mix, rolling_sums, span_hashes, text_slices

_ANCHOR = 96
_PROBE = 64
_PLACE_BITS = 28
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Blocks(NamedTuple):
    """Blocks of some texts: their first and last window, as places in the
    slice's data, the hash of their anchor, and the text they belong to."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    owner: np.ndarray
    sums: np.ndarray  # running sums of the slice

    def only(self, at: np.ndarray) -> Blocks:
        return Blocks(self.first[at], self.last[at], self.anchor[at], self.owner[at], self.sums)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n = len(values)
    rows = np.full((n // width + 2) * width, np.iinfo(np.int64).max)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def find_blocks(texts: Texts, length: int) -> Blocks:
    anchor = min(_ANCHOR, length // 2)
    sums = rolling_sums(texts.data)
    none = np.zeros(0, np.int64)
    windows = np.maximum(texts.ends - texts.starts - length + 1, 0)
    if not windows.any():
        return Blocks(none, none, none, none, sums)
    places = np.arange(len(texts.data) - anchor + 1)
    hashes = span_hashes(sums, places, places + anchor)
    ranked = ((hashes >> np.uint64(_PLACE_BITS + 1)) << np.uint64(_PLACE_BITS)).astype(np.int64) | places
    chosen = _sliding_least(ranked, length - anchor + 1) & ((1 << _PLACE_BITS) - 1)
    some = np.flatnonzero(windows)
    starts = np.repeat(texts.starts[some] - np.concatenate([[0], np.cumsum(windows[some])[:-1]]), windows[some]) + np.arange(windows.sum())
    at = chosen[starts]
    begins = np.ones(len(starts), dtype=bool)
    begins[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    begins = np.flatnonzero(begins)
    first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
    return Blocks(first, last, hashes[at[begins]].view(np.int64), np.searchsorted(texts.ends, first, side="right"), sums)


def _picked_strings(blocks: Blocks, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the strings of ``_PROBE`` bytes in some blocks that the
    hash picks, one in 16."""
    probe = min(_PROBE, length // 3)
    inside = np.zeros(len(blocks.sums) + 1, dtype=np.int64)
    np.add.at(inside, blocks.first, 1)
    np.add.at(inside, blocks.last + length - probe + 1, -1)
    places = np.flatnonzero(np.cumsum(inside))
    hashes = span_hashes(blocks.sums, places, places + probe)
    picked = hashes & np.uint64(15) == 0
    return places[picked], hashes[picked].view(np.int64)


def _places(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(ids.astype(np.int64).view(np.uint64) * _ODD + starts.astype(np.uint64)).view(np.int64)


def _blocks_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, Texts, Blocks]]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        for texts in text_slices(batch["text"]):
            yield ids[texts.first :], texts, find_blocks(texts, length)


def repeated_windows(documents: DataFrame, length: int, tables: ExitStack) -> DataFrame:
    """``id``, ``first`` and ``last``: runs of windows that start elsewhere too.  They can
    be read until ``tables``, the tables between, are closed."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, blocks in _blocks_of(batches, length):
            found, n = np.unique(blocks.anchor, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["anchor", "n"])

    common = documents.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    spark = documents.sparkSession
    seen_again = spark.sparkContext.broadcast(key_filter(common, "anchor"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, found in _blocks_of(batches, length):
            b = found.only(may_hold(seen_again.value, found.anchor))
            block = span_hashes(b.sums, b.first, b.last + length).view(np.int64)
            offset = texts.starts[b.owner]
            columns = [ids[b.owner], b.first - offset, b.last - offset, b.anchor, block]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "first", "last", "anchor", "block"])

    blocks = tables.enter_context(saved_meanwhile(documents.mapInArrow(candidates, "id long, first long, last long, anchor long, block long")))
    kinds = tables.enter_context(saved_meanwhile(blocks.groupBy("block").agg(F.count("*").alias("n"), F.min(F.struct("id", "first")).alias("one"), F.min("anchor").alias("anchor"))))
    whole = blocks.join(kinds.where("n > 1").select("block"), "block").select("id", "first", "last")

    # Blocks that share no more than their anchor: one of each kind is sorted.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    partial = kinds.join(mixed, "anchor").select("one.*")

    @F.arrow_udf("long")
    def place(ids: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array(_places(ids.to_numpy(), starts.to_numpy()))

    open_ends = spark.sparkContext.broadcast(key_filter(partial.select(place("id", "first").alias("place")), "place"))

    def partial_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Texts, Blocks]]:
        for ids, texts, b in _blocks_of(batches, length):
            yield ids, texts, b.only(may_hold(open_ends.value, _places(ids[b.owner], b.first - texts.starts[b.owner])))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, b in partial_blocks(batches):
            found, n = np.unique(_picked_strings(b, length)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["probe", "n"])

    common = documents.mapInArrow(probes, "probe long, n long").groupBy("probe").agg(F.sum("n").alias("n")).where("n > 1")
    probe_again = spark.sparkContext.broadcast(key_filter(common, "probe"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, b in partial_blocks(batches):
            size = b.last - b.first + 1
            starts = np.repeat(b.first - np.cumsum(size) + size, size) + np.arange(size.sum())
            # A window with a string found nowhere else is found nowhere else.
            places, strings = _picked_strings(b, length)
            alone = places[~may_hold(probe_again.value, strings)]
            free = np.searchsorted(alone, starts) == np.searchsorted(alone, starts + length - min(_PROBE, length // 3), side="right")
            starts, owner = starts[free], np.repeat(b.owner, size)[free]
            lead = np.zeros(len(starts), dtype=np.int64)
            for byte in range(7):
                lead = lead << 8 | texts.data[starts + byte]
            columns = [lead, span_hashes(b.sums, starts, starts + length).view(np.int64), ids[owner], starts - texts.starts[owner]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["lead", "rest", "id", "first"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, told = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            lead, rest = batch["lead"].to_numpy(), batch["rest"].to_numpy()
            same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
            again = np.append(same, False) | np.append(False, same)
            # The last row meets its next neighbour in the batch to come.
            last, told_before, told = batch.slice(batch.num_rows - 1), told, bool(again[-1])
            again[0] &= not told_before
            found = batch.filter(pa.array(again))
            yield pa.RecordBatch.from_arrays([found["id"], found["first"], found["first"]], ["id", "first", "last"])

    tails = tables.enter_context(saved_meanwhile(documents.mapInArrow(suffixes, "lead long, rest long, id long, first long")))
    in_order = tails.repartitionByRange("lead", "rest").sortWithinPartitions("lead", "rest")
    return whole.union(in_order.mapInArrow(neighbours, "id long, first long, last long"))


def _cut(data: bytes, runs: list[dict], length: int) -> tuple[bytes, int]:
    """What is left of a text, and the number of removed spans."""
    kept, spans, at, end = [], 0, 0, -1
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if first > end:
            kept.append(data[max(at, 0) : first])
            spans += 1
        end = max(end, last + length)
        at = end
    return b"".join(kept) + data[at:], spans


def cut_slices(column: pa.Array, runs: pa.Array, length: int) -> Iterator[pa.Array]:
    """Spans and what is left of each text, slice by slice: a task holds the parts of one
    slice at a time, not those of a whole batch."""
    for texts in text_slices(column):
        own = runs.slice(texts.first, len(texts.starts)).to_pylist()
        out = [_cut(texts.data[a:b].tobytes(), r or [], length) for a, b, r in zip(texts.starts, texts.ends, own)]
        yield pa.StructArray.from_arrays([pa.array([n for _, n in out], pa.int64()), pa.array([k for k, _ in out], pa.binary())], ["n_spans", "kept"])


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Per text: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    of removed bytes), ``kept``, the remaining bytes (``binary``), and ``row``, a
    struct of the other columns.  A cut can fall inside a character; decode
    ``kept`` accordingly."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (key, text)] or [F.lit(None).alias("none")]
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.struct(*others).alias("row"))
    with ExitStack() as tables:
        runs = saved(repeated_windows(texts.select("id", "text"), length, tables).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs")))

    @F.arrow_udf("n_spans long, kept binary")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, lists in columns:
            yield from cut_slices(column, lists, length)

    # Texts that surely stay whole are not shuffled.
    perhaps = perhaps_in(runs, "id", F.col("id"))
    sized = texts.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    whole = sized.where(~perhaps).select("id", "row", "n_bytes", F.lit(0).cast("long").alias("n_spans"), F.coalesce("text", F.lit("")).cast("binary").alias("kept"))
    changed = sized.where(perhaps).join(runs, "id", "left").select("id", "row", "n_bytes", cut("text", "runs").alias("cut")).select("id", "row", "n_bytes", "cut.*")
    both = whole.unionByName(changed)
    return both.select(F.col("id").alias(key), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", "kept", "row")
