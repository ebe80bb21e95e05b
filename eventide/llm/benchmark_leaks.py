"""Texts that hold the items of a benchmark, also in pieces and another order.

A benchmark item is compared with a text by greedy string tiling: the longest
run of words that both share becomes a tile, then the longest among the rest,
until no run of ``least`` words is left.  Tiles never overlap, and they may stand
in any order, so moving sentences about hides nothing.  The share of the item's
words under tiles is its *coverage*; from a threshold on, the text leaks it.

Every tile holds a shared *seed*, a run of ``least`` words.  A task joins the
seeds of its texts with those of the benchmark; only pairs whose seeds could
cover enough of the item are tiled.  The benchmark is sent out in blocks of
bounded size, with one pass over the texts for each.

Words are runs of letters and digits; case A-Z, punctuation and spacing do not
count.  In scripts that put no spaces between words, every character is a word.  An item
of fewer than ``least`` words is leaked by a text that holds all of it in one run.  Null
and empty texts leak nothing, and items without words are leaked by nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import PUNCTUATION, Texts, Words, lower_ascii, mix, split_words, text_slices, word_hashes

LEAST_WORDS = 5
COVERAGE = 0.5
#: Bytes of benchmark text that are sent to the executors at once, on average.
BLOCK_BYTES = 16_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22
_PRIME, _RADIX = (1 << 61) - 1, 1_000_003


def _runs_of(words: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """Karp-Rabin hash and start of every run of ``length`` free words."""
    top = pow(_RADIX, length, _PRIME)
    rolled = run = 0
    for end, word in enumerate(words):
        if not free[end]:
            rolled = run = 0
            continue
        rolled = (rolled * _RADIX + word) % _PRIME
        run += 1
        if run > length:
            rolled = (rolled - words[end - length] * top) % _PRIME
        if run >= length:
            yield rolled, end - length + 1


def tile(item: list[int], text: list[int], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles: start in the item, start in the text, words.  Ties go to the
    tile that starts first in the item, then in the text."""
    free_item, free_text = [True] * len(item), [True] * len(text)
    tiles = []
    length = max(least, min(len(item), len(text)) // 2)
    while True:
        where = defaultdict(list)
        for rolled, at in _runs_of(text, free_text, length):
            where[rolled].append(at)
        found = []
        for rolled, i in _runs_of(item, free_item, length):
            for j in where.get(rolled, ()):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]:
                    n += 1
                if n >= length:
                    found.append((-n, i, j))
        again = False
        for n, i, j in sorted(found):
            if all(free_item[i : i - n]) and all(free_text[j : j - n]):
                free_item[i : i - n] = free_text[j : j - n] = [False] * -n
                tiles.append((i, j, -n))
            else:
                again = True  # what is free of it may still be long enough
        if not again:
            if length == least:
                return tiles
            length = max(least, length // 2)


#: Scripts without spaces between words, as first and last code point of each range:
#: Thai and Lao, Myanmar, Khmer, kana to the unified ideographs, and their extensions.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x312F), (0x3400, 0x9FFF), (0x20000, 0x3FFFF)]


def split_terms(texts: Texts) -> Words:
    """Words, and single characters of scripts that put no spaces between words."""
    words, data = split_words(texts, PUNCTUATION), texts.data
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return words
    four = data[lead] >= 0xF0
    bytes_of = data[np.minimum(lead[:, None] + np.arange(4), len(data) - 1)].astype(np.int64) & 0x3F
    point = ((bytes_of[:, 0] & 0x0F) << 12) | (bytes_of[:, 1] << 6) | bytes_of[:, 2]
    point = np.where(four, ((bytes_of[:, 0] & 0x07) << 18) | (bytes_of[:, 1] << 12) | (bytes_of[:, 2] << 6) | bytes_of[:, 3], point)
    own = np.any([(point >= a) & (point <= b) for a, b in _UNSPACED], axis=0)
    cuts = np.union1d(lead[own], (lead + 3 + four)[own])
    word = np.searchsorted(words.starts, cuts, side="right") - 1
    cuts = cuts[(word >= 0) & (cuts > words.starts[word]) & (cuts < words.ends[word])]
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    return Words(starts, ends, np.searchsorted(texts.ends, starts, side="right"))


class Seeds(NamedTuple):
    """Seeds of some items, sorted: hash, the item and the word where it starts.
    ``size``: words of a seed."""

    size: int

    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    ids: list[int]
    words: list[np.ndarray]
    table: np.ndarray


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    gram = np.zeros_like(hashes)
    for k in range(size):
        gram = mix(gram * _ODD + np.roll(hashes, -k))
    return gram


def index_items(ids: list[int], texts: pa.Array, least: int) -> list[Seeds]:
    """Seeds of all items: of ``least`` words, and for shorter items of all their words."""
    items: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
    for part in text_slices(texts):
        found = split_terms(part)
        codes = word_hashes(lower_ascii(part.data), found)
        bounds = np.searchsorted(found.owner, np.arange(len(part.starts) + 1))
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                items[min(b - a, least)].append((ids[part.first + k], codes[a:b]))
    return [_seeds_of(int(size), own) for size, own in items.items()]


def _seeds_of(size: int, items: list[tuple[int, np.ndarray]]) -> Seeds:
    counts = [len(words) - size + 1 for _, words in items]
    flat = np.concatenate([_grams(words, size)[:n] for (_, words), n in zip(items, counts)])
    order = np.argsort(flat, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, dtype=bool)
    table[(flat >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
    item, at = np.repeat(np.arange(len(items)), counts), np.concatenate([np.arange(n) for n in counts])
    return Seeds(size, flat[order], item[order], at[order], [i for i, _ in items], [words for _, words in items], table)


def _covered(starts: np.ndarray, length: int) -> np.ndarray:
    return np.unique(starts[:, None] + np.arange(length))


def leaks_of(seeds: Seeds, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int, int, int]]:
    """Text number, item id, coverage, tiles, first and last byte of the tiles."""
    least = seeds.size
    for part in text_slices(texts):
        words = split_terms(part)
        if len(words.starts) < least:
            continue
        codes = word_hashes(lower_ascii(part.data), words)
        grams = _grams(codes, least)[: len(codes) - least + 1]
        hits = np.flatnonzero(seeds.table[(grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        hits = hits[words.owner[hits] == words.owner[hits + least - 1]]
        begin = np.searchsorted(seeds.hashes, grams[hits], side="left")
        n = np.searchsorted(seeds.hashes, grams[hits], side="right") - begin
        seed = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        place = np.repeat(hits, n)
        order = np.lexsort((place, seeds.item[seed], words.owner[place]))
        seed, place = seed[order], place[order]
        pair = np.flatnonzero(np.diff(words.owner[place], prepend=-1) | np.diff(seeds.item[seed], prepend=-1))
        for a, b in zip(pair, np.append(pair[1:], len(place))):
            item = seeds.item[seed[a]]
            wanted = coverage * len(seeds.words[item])
            if len(_covered(seeds.at[seed[a:b]], least)) < wanted:
                continue
            # Tiles lie where seeds do; a break keeps separate runs apart.
            own = _covered(place[a:b], least)
            breaks = np.flatnonzero(np.diff(own) > 1) + 1
            text = np.insert(codes[own], breaks, 0).tolist()
            where = np.insert(own, breaks, own[breaks - 1] if len(breaks) else 0)
            tiles = tile(seeds.words[item].tolist(), text, least)
            total = sum(t[2] for t in tiles)
            if total >= wanted:
                owner, offset = words.owner[place[a]], part.starts[words.owner[place[a]]]
                start = min(words.starts[where[j]] for _, j, _ in tiles) - offset
                end = max(words.ends[where[j + n - 1]] for _, j, n in tiles) - offset
                yield int(part.first + owner), seeds.ids[item], total / len(seeds.words[item]), len(tiles), int(start), int(end)


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", least: int = LEAST_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """One row for each text and item that it leaks: ``key``, ``item_id``,
    ``coverage``, ``n_tiles``, and the bytes ``[start, end)`` that hold the tiles.  Keys of
    texts and items are integers."""
    spark = documents.sparkSession
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def one_pass(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        column = own["text"].combine_chunks() if own.num_rows else pa.array([], pa.string())
        seeds = spark.sparkContext.broadcast(index_items(own["id"].to_pylist(), column, least))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(zip(*(leak for own in seeds.value for leak in leaks_of(own, batch["text"], coverage))))
                if found:
                    kinds = [pa.int64(), pa.float64(), pa.int32(), pa.int64(), pa.int64()]
                    columns = [batch["key"].take(pa.array(found[0])), *map(pa.array, found[1:], kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "item_id", "coverage", "n_tiles", "start", "end"])

        return texts.mapInArrow(search, "key long, item_id long, coverage double, n_tiles int, start long, end long")

    return reduce(DataFrame.union, map(one_pass, range(blocks))).withColumnRenamed("key", key)
