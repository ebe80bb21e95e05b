"""Phrases: words that stand together far more often than chance would have it.

Every shard of a few million words gets an *FM-index* over word ids: the words in
the order of what follows them, with the word before each, and the same for the
reversed text.  All places of a phrase lie side by side in both, so a phrase is
a pair of intervals; one step extends every phrase of a length by every word
that stands to its left or right, and the sizes of the new intervals are counts.
Counts are summed over the shards.

Nearly all phrases are rare.  So a first pass adds the counts of all of them to a table
of cells, each an upper bound for every phrase that falls there.  The second pass extends
only phrases that may be frequent enough, since none is more frequent than its parts, and
only their exact counts are shuffled.

Letters A-Z are lower-cased.  Phrases never cross one of ``.,;:!?``, a line break or the
end of a text; within these pieces, spaces and tabs part words.  Languages are
counted apart, texts without one as ``und``.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import saved
from eventide.llm.text import lower_ascii, mix, split_words, text_slices, word_hashes

#: Words of one index, on average; a longer text is one shard of its own.
SHARD_WORDS = 1 << 20
#: Least and most cells of the table of upper bounds, as powers of two.  With more
#: words than cells, more phrases are counted that turn out to be rare.
CELL_BITS = (16, 29)
_BLOCK_BITS = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


class Phrases(NamedTuple):
    """Phrases of one length: the ids of their words, one row a phrase, how often
    each stands in the shard, and where its interval starts in either order."""

    words: np.ndarray
    counts: np.ndarray
    following: np.ndarray
    preceding: np.ndarray

    def only(self, keep: np.ndarray) -> Phrases:
        return Phrases(*(x[keep] for x in self))


class Order:
    """Places of a text in the order of the next ``depth`` ids; id 0 parts pieces."""

    def __init__(self, text: np.ndarray, n_ids: int, depth: int):
        key, span = text.astype(np.int64), n_ids
        for k in range(1, depth):
            if span * n_ids >= 1 << 63:
                key = np.unique(key, return_inverse=True)[1]
                span = int(key.max()) + 1
            key *= n_ids
            key[:-k] += text[k:]
            span *= n_ids
        #: The id before each place, in this order.
        self.before = text[np.argsort(key) - 1]
        self.firsts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_ids))])

    @cached_property
    def ranks(self) -> np.ndarray:
        """How many of the places before each one have the same id before them."""
        order = np.argsort(self.before, kind="stable")
        ranks = np.empty(len(order), dtype=np.int64)
        sizes = np.bincount(self.before)
        ranks[order] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return ranks

    def extend(self, starts: np.ndarray, sizes: np.ndarray, again: bool) -> tuple[np.ndarray, ...]:
        """Every id that stands before the places of each interval.  Returns the number of
        the interval, the id, its count, how far into its interval the longer phrase starts in
        the other order and, if it shall be extended here ``again``, where it starts in this one."""
        owner = np.repeat(np.arange(len(starts)), sizes)
        offsets = np.cumsum(sizes) - sizes
        places = np.arange(len(owner)) + (starts - offsets)[owner]
        key = owner * len(self.firsts) + self.before[places]
        if again:
            order = np.argsort(key, kind="stable")
            key = key[order]
        else:
            key.sort()
        first = np.flatnonzero(np.diff(key, prepend=-1))
        owner, word = np.divmod(key[first], len(self.firsts))
        counts = np.diff(first, append=len(key))
        starts = self.firsts[word] + self.ranks[places[order[first]]] if again else np.zeros_like(first)
        some = word > 0
        return tuple(x[some] for x in (owner, word, counts, first - offsets[owner], starts))


class PhraseIndex:
    """Counts of all phrases of a text of word ids, by extension to both sides.
    Phrases of up to ``depth + 1`` words can be reached."""

    def __init__(self, text: np.ndarray, n_ids: int, depth: int):
        self.text, self.n_ids, self.depth = text, n_ids, depth

    @cached_property
    def following(self) -> Order:
        return Order(self.text, self.n_ids, self.depth)

    @cached_property
    def preceding(self) -> Order:
        return Order(self.text[::-1], self.n_ids, self.depth)

    def words(self) -> Phrases:
        counts = np.bincount(self.text, minlength=self.n_ids)
        starts = np.cumsum(counts) - counts
        ids = np.flatnonzero(counts[1:]) + 1
        return Phrases(ids[:, None], counts[ids], starts[ids], starts[ids])

    def extend_left(self, phrases: Phrases, again: bool) -> Phrases:
        owner, word, counts, into, starts = self.following.extend(phrases.following, phrases.counts, again)
        return Phrases(np.column_stack([word, phrases.words[owner]]), counts, starts, phrases.preceding[owner] + into)

    def extend_right(self, phrases: Phrases, again: bool) -> Phrases:
        owner, word, counts, into, starts = self.preceding.extend(phrases.preceding, phrases.counts, again)
        return Phrases(np.column_stack([phrases.words[owner], word]), counts, phrases.following[owner] + into, starts)

    def phrases(self, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Phrases]:
        """Words, word pairs and so on.  Only phrases that ``keep`` marks are extended.
        Pairs grow to the right, longer phrases to the left."""
        found = self.words()
        for length in range(1, self.depth + 2):
            if length > 1:
                found = self.extend_right(found, False) if length == 2 else self.extend_left(found, length <= self.depth)
            if keep:
                found = found.only(keep(found.words))
            yield found


class Shard(NamedTuple):
    """Texts as ids, with the hash, the spelling and the language of each id."""

    text: np.ndarray
    hashes: np.ndarray
    spellings: pa.Array
    languages: pa.Array


class _Words(NamedTuple):
    hashes: np.ndarray
    new_piece: np.ndarray
    language: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _salt(language: str) -> int:
    return int.from_bytes(blake2b(language.encode(), digest_size=8).digest(), "little")


def _read_words(batch: pa.RecordBatch, languages: dict[str, int]) -> Iterator[_Words]:
    own = np.array([languages.setdefault(x, len(languages)) for x in batch["lang"].to_pylist()], dtype=np.int32)
    salts = np.array([_salt(x) for x in languages], dtype=np.uint64)
    for texts in text_slices(batch["text"]):
        words = split_words(texts, _BETWEEN)
        if len(words.starts):
            data = lower_ascii(texts.data)
            language = own[texts.first + words.owner]
            breaks = np.cumsum(_BREAKS[data])[words.starts]
            new_piece = (np.diff(breaks, prepend=-1) > 0) | (np.diff(words.owner, prepend=-1) > 0)
            yield _Words(word_hashes(data, words) ^ salts[language], new_piece, language, words.starts.astype(np.int32), words.ends.astype(np.int32), data)


def _as_shard(parts: list[_Words], languages: dict[str, int]) -> Shard:
    """One shard of all ``parts``.  They are taken off the list, as they are large."""
    shift = np.cumsum([0, *(len(p.data) for p in parts[:-1])])
    starts, ends = (np.concatenate([p[k] + s for p, s in zip(parts, shift)]) for k in (3, 4))
    hashes, new_piece, language = (np.concatenate([p[k] for p in parts]) for k in range(3))
    distinct, sample, ids = np.unique(hashes, return_index=True, return_inverse=True)
    text = np.zeros(len(ids) + np.count_nonzero(new_piece) + 1, dtype=np.int32)
    text[np.arange(len(ids)) + np.cumsum(new_piece)] = ids + 1
    raw = b"".join(p.data.tobytes() for p in parts)
    parts.clear()
    spellings = [None, *(raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist()))]
    named = pa.array(list(languages), pa.string()).take(pa.array(np.append(0, language[sample])))
    return Shard(text, np.append(np.uint64(0), distinct), pa.array(spellings, pa.binary()), named)


def shards(batches: Iterator[pa.RecordBatch], limit: int = SHARD_WORDS) -> Iterator[Shard]:
    """The texts (``text``, ``lang``) of a task, in shards of about ``limit`` words."""
    parts, size, languages = [], 0, {}
    for batch in batches:
        for words in _read_words(batch, languages):
            if size and size + len(words.hashes) > limit:
                yield _as_shard(parts, languages)
                size = 0
            parts.append(words)
            size += len(words.hashes)
    if parts:
        yield _as_shard(parts, languages)


def _cells(hashes: np.ndarray, words: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each phrase."""
    code = np.zeros(len(words), dtype=np.uint64)
    for k in range(words.shape[1]):
        code = mix(code * _ODD + hashes[words[:, k]])
    return (code >> np.uint64(64 - bits)).astype(np.int64)


def pack_cells(cells: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted cells as steps of one byte from the start of their block; 255 is a step
    without a cell.  Also returns where each block starts among the steps and the cells."""
    first = np.searchsorted(cells, np.arange(blocks + 1) << _BLOCK_BITS)
    gaps = np.diff(cells, prepend=0)
    starts = first[:-1][first[:-1] < first[1:]]
    gaps[starts] = cells[starts] & ((1 << _BLOCK_BITS) - 1)
    long, rest = np.divmod(gaps, 255)
    passed = np.append(0, np.cumsum(long + 1))
    steps = np.full(passed[-1], 255, dtype=np.uint8)
    steps[passed[1:] - 1] = rest
    return steps, passed[first], first


def unpack_cells(steps: np.ndarray) -> np.ndarray:
    """The cells of a block, counted from its start."""
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def frequent_cells(texts: DataFrame, bits: int, max_words: int, least: int) -> np.ndarray:
    """One bit for each of 2^``bits`` cells: whether the phrases that fall there come to
    ``least`` or more.  Counts travel in blocks of cells."""
    most, blocks = min(least, 255), 1 << bits - _BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            found = [(_cells(shard.hashes, p.words, bits), p.counts) for p in PhraseIndex(shard.text, len(shard.hashes), max_words - 1).phrases()]
            # One number holds a cell and a count, so that sorting keeps them together.
            both = np.concatenate([cell << 8 | np.minimum(n, most) for cell, n in found])
            both.sort()
            cells, counts = both >> 8, both & 255
            first = np.flatnonzero(np.diff(cells, prepend=-1))
            counts = np.minimum(np.add.reduceat(counts, first), most).astype(np.uint8)
            steps, step_bounds, bounds = pack_cells(cells[first], blocks)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks)), _binary(steps, step_bounds), _binary(counts, bounds)], ["block", "steps", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, steps, counts in zip(batch["block"].to_pylist(), batch["steps"], batch["counts"]):
                total = totals.setdefault(block, np.zeros(1 << _BLOCK_BITS, dtype=np.uint8))
                cells = unpack_cells(np.frombuffer(steps.as_buffer(), np.uint8))
                total[cells] = np.minimum(total[cells].astype(np.int64) + np.frombuffer(counts.as_buffer(), np.uint8), most)
        found = [np.packbits(t >= most, bitorder="little").tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(found, pa.binary())], ["block", "bits"])

    counted = texts.mapInArrow(count, "block long, steps binary, counts binary").repartition("block")
    found = counted.mapInArrow(add, "block long, bits binary").toArrow()
    out = np.zeros((blocks, 1 << _BLOCK_BITS - 3), dtype=np.uint8)
    for block, own in zip(found["block"].to_pylist(), found["bits"]):
        out[block] = np.frombuffer(own.as_buffer(), np.uint8)
    return out.ravel()


def count_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, min_count: int = 10) -> DataFrame:
    """``lang``, ``phrase`` (joined by spaces), ``n_words`` and ``n`` of every word
    and phrase of up to ``max_words`` words that occurs ``min_count`` times or more
    in its language.  The row with a null phrase has the number of all words."""
    texts = documents.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    # About as many cells as words.
    bits = min(max((size // 6).bit_length() - 1, CELL_BITS[0]), CELL_BITS[1])
    found = texts.sparkSession.sparkContext.broadcast(frequent_cells(texts, bits, max_words, min_count))

    def rows(shard: Shard, phrases: Phrases) -> pa.RecordBatch:
        columns = [shard.spellings.take(pa.array(phrases.words[:, k])) for k in range(phrases.words.shape[1])]
        phrase = pc.binary_join_element_wise(*columns, b" ")
        n_words = pa.array(np.full(len(phrase), len(columns), dtype=np.int32))
        return pa.RecordBatch.from_arrays([shard.languages.take(pa.array(phrases.words[:, 0])), phrase, n_words, pa.array(phrases.counts)], ["lang", "phrase", "n_words", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):

            def frequent(words: np.ndarray) -> np.ndarray:
                cell = _cells(shard.hashes, words, bits)
                return found.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1

            index = PhraseIndex(shard.text, len(shard.hashes), max_words - 1)
            words = index.words()
            total = pa.table({"lang": shard.languages.take(pa.array(words.words[:, 0])), "n": words.counts}).group_by("lang").aggregate([("n", "sum")]).combine_chunks()
            columns = [total["lang"], pa.nulls(len(total), pa.binary()), pa.array(np.zeros(len(total), np.int32)), total["n_sum"]]
            yield from pa.table(columns, ["lang", "phrase", "n_words", "n"]).to_batches()
            for phrases in index.phrases(frequent):
                yield rows(shard, phrases)

    counted = texts.mapInArrow(count, "lang string, phrase binary, n_words int, n long")
    summed = counted.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("phrase").isNull())
    return summed.withColumn("phrase", F.col("phrase").cast("string"))


def _joined(first: str, length: str) -> F.Column:
    return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")


def collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language, best first: ``lang``, ``rank``, ``phrase``,
    ``a`` (its count), ``l`` and ``r`` (those of its two parts), ``n`` (all words) and ``score``.

    A phrase is cut in two where its parts bind least: ``score`` is the least
    ``1000000 * a * a / (l * r)``, rounded down.  A phrase that stands inside a longer
    one at least ``absorbed_percent`` in a hundred times is part of that one and left
    out.  Ties go to the more frequent phrase, then to the one that sorts first.
    """
    counted = saved(count_phrases(documents, text, lang, max_words, min_count))
    phrases = counted.where("n_words > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), "n_words", F.col("n").alias("a"))
    parts = counted.where("n_words > 0").select("lang", "phrase", "n")

    inner = F.expr("flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(1, n_words - m + 1), k -> array_join(slice(words, k, m), ' '))))")
    absorbed = phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = phrases.join(absorbed, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    cuts = left.select("*", F.explode(F.expr("sequence(1, n_words - 1)")).alias("k")).withColumns({"first": _joined("1", "k"), "rest": _joined("k + 1", "n_words")})
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(14,0)) * cast(a as decimal(14,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counted.where("phrase is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
