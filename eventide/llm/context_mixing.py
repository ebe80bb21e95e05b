"""Scoring texts with a language model that mixes bit predictors.

Every word is spelled letter by letter and every letter bit by bit, in a code
that gives frequent letters fewer bits.  A text ends with a letter of its own.
Each bit gets a probability in three steps:

* Four predictors count the ones and zeros that followed a hashed context: the last
  three letters of the word; the word so far, which amounts to the frequency of
  words; and the latest letters together with the last guide word before, or with
  the one before that.  Guide words are the most frequent words of all texts; they
  tell which language, and often which topic, the words after them belong to.
* A logistic mixer adds up the log-odds with weights.  How well the contexts are
  known gates which weights apply.  They are learned online from all training
  texts, by every task over its own texts, each bit predicted by the
  counts without it; Spark adds up what the tasks learned.
* An adaptive map then moves the mixed probability to what really happened at
  such probabilities.

The table of repeated passages grows with the corpus: a phrase is about 16 words
long and ends at words that a hash picks, so repeated passages fall into equal
phrases.  A phrase is written either by its frequency or, after an escape, letter by
letter; the chances of both add up.  A training text does not count as evidence for
its own phrases.

All counts cover every training text.  They are frozen for scoring, so texts are
scored independently of each other, of their order and of the layout of files.

Letters A-Z are lower-cased; words are runs of anything but ASCII white space.
A null or empty text is only its end.  Without training texts the predictors know
nothing.  Repeated rows are scored each on its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import saved
from eventide.llm.text import Texts, Words, lower_ascii, mix, running_sums, span_hashes, split_words, text_slices, word_hashes

#: Frequent words that every task holds to look up their counts; the others are joined.
BOOK_WORDS = 400_000
BOOK_COUNT = 4
#: One training text in so many, chosen by a hash, also teaches the mixer: all of them.
MIXER_SHARE = 1
#: The most frequent words, which tell the language or topic of the words after them.
GUIDE_WORDS = 128
#: Bytes of text in which equal words are looked up once.
COUNTED_BYTES = 1 << 20

_STOP, _END = 0x20, 0x0A  # letters that end a word and a text; no word holds them
_END_WORD = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text among word hashes
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NODE = np.uint64(0xC4CEB9FE1A85EC53)
_PREDICTORS = 4
_SLOT_BITS = 21
_BLOCK = 1 << 14  # counts that travel in one row
_GATES = 4**_PREDICTORS  # how well each predictor knows the context
_STEPS = 24  # of the adaptive map
_PIECE = 1 << 15  # letters scored at once

WORD, PHRASE, LETTER = 0, 1, 2  # what is counted
WEIGHTS, TARGET, ONES, TOTAL = 0, 1, 2, 3  # what the mixer learns

# Log-odds, and how well a context is known, by its counts of ones and zeros.
_ones, _zeros = np.divmod(np.arange(1 << 16), 256)
_ODDS = np.log((_ones + 0.2) / (_zeros + 0.2)).astype(np.float32)
_KNOWN = np.digitize(_ones + _zeros, [1, 4, 32]).astype(np.uint8)


@dataclass
class LetterCode:
    """A prefix code: the branches that lead to each letter, and where each turns."""

    size: np.ndarray
    branch: np.ndarray
    turn: np.ndarray

    @classmethod
    def of(cls, frequency: np.ndarray) -> LetterCode:
        heap = [(int(n) + 1, letter, [letter]) for letter, n in enumerate(frequency)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in heap]
        for branch in range(1, len(paths)):
            (n, _, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for turn, letters in enumerate((left, right)):
                for letter in letters:
                    paths[letter].append((branch, turn))
            heapq.heappush(heap, (n + m, 256 + branch, left + right))
        size = np.array([len(p) for p in paths])
        table = np.zeros((2, 256, size.max()), dtype=np.int64)
        for letter, path in enumerate(paths):
            table[:, letter, : len(path)] = np.array(path[::-1]).T
        return cls(size, *table)


@dataclass
class Mixer:
    weights: np.ndarray  # by gate and predictor
    steps: np.ndarray  # the adaptive map, by branch and mixed log-odds


@dataclass
class Model:
    book: np.ndarray  # hashes of frequent words, sorted
    count: np.ndarray  # of each of them in training
    guides: np.ndarray
    code: LetterCode
    evidence: np.ndarray  # per context: ones and zeros in a byte each
    mixer: Mixer


class Spelled(NamedTuple):
    """Letters of some words, their hashed contexts, where each word starts, and how
    often it counts."""

    letters: np.ndarray
    contexts: np.ndarray
    first: np.ndarray
    times: np.ndarray


def _tokens(texts: Texts, words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts in order: hash, text, and number of the word or -1
    for the end of a text."""
    stops = np.searchsorted(words.owner, np.arange(len(texts.starts)), side="right")
    hashes = np.insert(word_hashes(data, words), stops, _END_WORD)
    return hashes, np.insert(words.owner, stops, np.arange(len(stops))), np.insert(np.arange(len(words.starts)), stops, -1)


def _spell(guides: np.ndarray, data: np.ndarray, words: Words, hashes: np.ndarray, owner: np.ndarray, number: np.ndarray) -> tuple[Spelled, np.ndarray]:
    """The distinct tokens with the two guide words before them, spelled; and which of
    these each token is."""
    token = np.arange(len(number))
    opening = np.flatnonzero(np.diff(owner, prepend=-1))
    begin = np.repeat(opening, np.diff(np.append(opening, len(number))))
    guide = np.maximum.accumulate(np.where(np.isin(hashes, guides), token + 1, 0))
    guide = np.concatenate([[0], guide[:-1]]) - 1
    far = np.where(guide >= begin, guide[guide], -1)
    far = np.where(far >= begin, hashes[far], np.uint64(0)) * _NODE
    guide = np.where(guide >= begin, hashes[guide], np.uint64(0)) * _NODE
    _, one, which, times = np.unique(mix(hashes * _ODD + guide + far * _ODD), return_index=True, return_inverse=True, return_counts=True)

    number = number[one]
    word = number >= 0
    size = np.ones(len(one), dtype=np.int64)
    size[word] += (words.ends - words.starts)[number[word]]
    first = np.cumsum(size) - size
    at = np.arange(size.sum())
    place = at - np.repeat(first, size)
    letters = np.full(len(at), _STOP, dtype=np.uint8)
    inside = place < np.repeat(size - 1, size)
    letters[inside] = data[np.repeat(words.starts[number[word]], size[word] - 1) + place[inside]]
    letters[first[~word]] = _END

    last = np.zeros(len(at), dtype=np.uint64)
    for back in (1, 2, 3):
        last[back:] |= np.where(place[back:] >= back, letters[:-back], 0).astype(np.uint64) << np.uint64(8 * back - 8)
    so_far = span_hashes(running_sums(letters.astype(np.uint64) * _ODD + np.uint64(1)), at - place, at)
    # After a guide word count whole beginnings of words, but of long words only the last letters.
    recent = np.where(place <= 4, so_far, last + np.uint64(1 << 32))
    contexts = [last, so_far, recent ^ np.repeat(guide[one], size), recent ^ np.repeat(far[one] + np.uint64(1), size)]
    return Spelled(letters, np.stack(contexts) * _ODD, first, times), which


def _bits(code: LetterCode, spelled: Spelled) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bit by bit of the letters' codes, a piece at a time: which letters have it, the
    slots of its contexts, its branch of the code, and the bit."""
    table = (np.arange(_PREDICTORS, dtype=np.int32) << _SLOT_BITS)[:, None]
    for a in range(0, len(spelled.letters), _PIECE):
        at = np.arange(a, min(a + _PIECE, len(spelled.letters)))
        for k in range(code.branch.shape[1]):
            at = at[code.size[spelled.letters[at]] > k]
            if not len(at):
                break
            branch = code.branch[spelled.letters[at], k]
            slots = ((spelled.contexts.take(at, axis=1) ^ branch.astype(np.uint64) * _NODE) * _ODD >> np.uint64(64 - _SLOT_BITS)).astype(np.int32) + table
            yield at, slots, branch, code.turn[spelled.letters[at], k]


def _phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first token of each phrase."""
    ends = np.flatnonzero((hashes & np.uint64(15) == 0) | (hashes == _END_WORD)) + 1
    starts = np.concatenate([[0], ends[:-1]])
    return span_hashes(running_sums(hashes), starts, ends), starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of phrases and of letters."""

    def counted(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["kind", "key", "n"])

    letters = np.zeros(256, dtype=np.int64)
    for batch in batches:
        for texts in text_slices(batch["text"]):
            data = lower_ascii(texts.data)
            letters += np.bincount(data, minlength=256)
            hashes, _, _ = _tokens(texts, split_words(texts), data)
            yield counted(WORD, *np.unique(hashes, return_counts=True))
            yield counted(PHRASE, *np.unique(_phrases(hashes)[0], return_counts=True))
    yield counted(LETTER, np.arange(256), letters)


def _blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What was counted, block by block: places in the block and counts, in few bytes,
    so that a small task sends little."""
    found = np.flatnonzero(counts)
    values = counts.ravel()[found]
    bounds = np.searchsorted(found, np.arange(0, counts.size + 1, _BLOCK))
    for block in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[block], bounds[block + 1])
        width = np.min_scalar_type(values[own].max())
        columns = [[block], [width.itemsize], [(found[own] % _BLOCK).astype(np.uint16).tobytes()], [values[own].astype(width).tobytes()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["block", "width", "places", "counts"])


def _context_counter(code: LetterCode, guides: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros((_PREDICTORS, 2 << _SLOT_BITS), dtype=np.uint32)
        for batch in batches:
            for texts in text_slices(batch["text"], COUNTED_BYTES):
                data, words = lower_ascii(texts.data), split_words(texts)
                spelled, _ = _spell(guides, data, words, *_tokens(texts, words, data))
                times = np.repeat(spelled.times, np.diff(np.append(spelled.first, len(spelled.letters)))).astype(np.uint32)
                for at, where, _, bit in _bits(code, spelled):
                    for k in range(_PREDICTORS):
                        np.add.at(slots[k], (where[k] - (k << _SLOT_BITS)) * 2 + bit, times[at])
        yield from _blocks(slots)

    return count


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the blocks of all tasks and scale each context's counts to a byte each."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, width, places, counts in zip(*(batch[c].to_pylist() for c in ("block", "width", "places", "counts"))):
            if block not in sums:
                sums[block] = np.zeros(_BLOCK, dtype=np.int64)
            sums[block][np.frombuffer(places, np.uint16)] += np.frombuffer(counts, dtype=f"u{width}").astype(np.int64)
    for block, total in sums.items():
        pairs = total.reshape(-1, 2)
        scale = np.maximum(pairs.max(axis=1, keepdims=True) / 255, 1)
        small = np.ceil(pairs / scale).clip(0, 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([small.tobytes()], pa.binary())], ["block", "counts"])


def _known(counts: np.ndarray) -> np.ndarray:
    """The gate of each bit."""
    gate = np.zeros(counts.shape[1], dtype=np.int64)
    for own in counts:
        gate = gate * 4 + _KNOWN.take(own)
    return gate


def _mix(odds: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(sum(x * w.take(gate) for x, w in zip(odds, weights.T)), -12, 12)


def _step(mixed: np.ndarray) -> np.ndarray:
    return ((mixed + 12) * np.float32((_STEPS - 1) / 24) + np.float32(0.5)).astype(np.int32)


def new_mixer() -> Mixer:
    expected = 1 / (1 + np.exp(-(np.arange(_STEPS) * 24 / (_STEPS - 1) - 12)))
    return Mixer(np.full((_GATES, _PREDICTORS), 0.3, np.float32), np.tile(expected.astype(np.float32), (256, 1)))


class Lesson:
    """What one task learns for the mixer, by Newton steps after every piece of text."""

    def __init__(self, strength: float = 30.0):
        self.bend = np.tile(np.eye(_PREDICTORS) * strength, (_GATES, 1, 1))
        self.start, self.mixer = self.bend.copy(), new_mixer()
        self.ones, self.total = np.zeros(256 * _STEPS), np.zeros(256 * _STEPS)

    def learn(self, code: LetterCode, counts: np.ndarray, spelled: Spelled) -> None:
        for _, slots, branch, bit in _bits(code, spelled):
            own = counts[slots]
            own = own - np.where(bit, np.minimum(own >> 8, 1) << 8, np.minimum(own & 255, 1)).astype(np.uint16)
            odds, gate = _ODDS[own], _known(own)
            mixed = _mix(odds, gate, self.mixer.weights)
            one = 1 / (1 + np.exp(-mixed))
            cell = branch * _STEPS + _step(mixed)
            self.ones += np.bincount(cell, bit, len(self.ones))
            self.total += np.bincount(cell, minlength=len(self.total))
            spread, miss = np.maximum(one * (1 - one), 1e-3), bit - one
            slope = np.stack([np.bincount(gate, miss * x, _GATES) for x in odds], axis=1)
            for i in range(_PREDICTORS):
                for j in range(i + 1):
                    both = np.bincount(gate, spread * odds[i] * odds[j], _GATES)
                    self.bend[:, i, j] += both
                    if i != j:
                        self.bend[:, j, i] += both
            self.mixer.weights += np.linalg.solve(self.bend, slope[:, :, None])[:, :, 0].astype(np.float32)

    def learned(self) -> Iterator[tuple[int, np.ndarray]]:
        bend = self.bend - self.start
        yield WEIGHTS, bend.ravel()
        yield TARGET, np.einsum("gij,gj->gi", bend, self.mixer.weights).ravel()
        yield ONES, self.ones
        yield TOTAL, self.total


def joined_lessons(found: dict[int, np.ndarray], strength: float = 30.0) -> Mixer:
    """The mixer from the summed lessons of all tasks."""
    mixer = new_mixer()
    bend = found[WEIGHTS].reshape(_GATES, _PREDICTORS, _PREDICTORS) + np.eye(_PREDICTORS) * strength
    target = found[TARGET].reshape(_GATES, _PREDICTORS) + mixer.weights * strength
    weights = np.linalg.solve(bend, target[:, :, None])[:, :, 0].astype(np.float32)
    ones, total = found[ONES].reshape(256, _STEPS), found[TOTAL].reshape(256, _STEPS)
    return Mixer(weights, ((ones + 8 * mixer.steps) / (total + 8)).astype(np.float32))


def word_bits(code: LetterCode, counts: np.ndarray, mixer: Mixer, spelled: Spelled) -> np.ndarray:
    """Bits that each of the spelled words takes."""
    out = np.zeros(len(spelled.letters), dtype=np.float32)
    weights, steps = np.asfortranarray(mixer.weights), mixer.steps.ravel()
    for at, slots, branch, bit in _bits(code, spelled):
        own = counts.take(slots)
        mixed = _mix(_ODDS.take(own), _known(own), weights)
        one = (1 / (1 + np.exp(-mixed)) + steps.take(branch * _STEPS + _step(mixed))) / 2
        out[at] -= np.log2(np.where(bit, one, 1 - one))
    return np.add.reduceat(out, spelled.first, dtype=np.float64)


def _place(book: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted book, or -1."""
    if not len(book):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(book, keys), len(book) - 1)
    return np.where(book[at] == keys, at, -1)


def _frequent(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Frequent words, ``most`` at most, and their counts; tokens and distinct words of all."""
    sizes = words.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    least, held = 1 << 62, 0
    for row in sizes:
        held += row["words"]
        if held > most or row["least"] < BOOK_COUNT:
            break
        least = row["least"]
    book = words.where(F.col("n") >= least).select("key", "n").toArrow()
    key, n = book["key"].to_numpy().view(np.uint64), book["n"].to_numpy()
    order = np.argsort(key)
    return key[order], n[order], sum(r["n"] for r in sizes), sum(r["words"] for r in sizes)


def count_contexts(learned: DataFrame, code: LetterCode, guides: np.ndarray) -> np.ndarray:
    """Ones and zeros after each context, over all texts: the ones in the upper byte."""
    blocks = learned.mapInArrow(_context_counter(code, guides), "block int, width int, places binary, counts binary")
    summed = blocks.repartition(64, "block").mapInArrow(_add_blocks, "block int, counts binary").toArrow()
    pairs = np.zeros((_PREDICTORS << _SLOT_BITS, 2), dtype=np.uint8)
    for block, counts in zip(summed["block"].to_pylist(), summed["counts"]):
        pairs[block * _BLOCK // 2 : (block + 1) * _BLOCK // 2] = np.frombuffer(counts.as_buffer(), np.uint8).reshape(-1, 2)
    return pairs[:, 1].astype(np.uint16) << 8 | pairs[:, 0]


def train_mixer(learned: DataFrame, model: Model) -> Mixer:
    """The mixer, learned from ``learned`` with the counts of all training texts."""
    shared = learned.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lesson, model = Lesson(), shared.value
        for batch in batches:
            for texts in text_slices(batch["text"], COUNTED_BYTES):
                data, words = lower_ascii(texts.data), split_words(texts)
                lesson.learn(model.code, model.evidence, _spell(model.guides, data, words, *_tokens(texts, words, data))[0])
        for kind, values in lesson.learned():
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), kind, np.int32)), pa.array(at.astype(np.int32)), pa.array(values[at].astype(float))], ["kind", "at", "value"])

    rows = learned.mapInArrow(learn, "kind int, at int, value double").groupBy("kind", "at").agg(F.sum("value").alias("value")).toArrow()
    kind, at, value = (rows[c].to_numpy() for c in ("kind", "at", "value"))
    sizes = {WEIGHTS: _GATES * _PREDICTORS**2, TARGET: _GATES * _PREDICTORS, ONES: 256 * _STEPS, TOTAL: 256 * _STEPS}
    return joined_lessons({k: np.bincount(at[kind == k], value[kind == k], size) for k, size in sizes.items()})


def _score(model: Model, texts: Texts, learned: np.ndarray) -> list[pa.Array]:
    """Per text: tokens, tokens in the book, sum of log10(count + 1) of those, the
    words that the book lacks; and its distinct phrases: hash, times, how many of
    all training texts' are its own, and mean log10 probability letter by letter."""
    n = len(texts.starts)
    data, words = lower_ascii(texts.data), split_words(texts)
    hashes, owner, number = _tokens(texts, words, data)
    spelled, pair = _spell(model.guides, data, words, hashes, owner, number)
    chance = -word_bits(model.code, model.evidence, model.mixer, spelled)[pair] * np.log10(2)

    place = _place(model.book, hashes)
    listed = place >= 0
    logs = np.zeros(len(hashes))
    logs[listed] = np.log10(model.count[place[listed]] + 1.0)
    other = np.flatnonzero(~listed)
    rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[other], np.arange(n + 1)), pa.int32()), pa.array(hashes[other].view(np.int64)))

    phrase, start = _phrases(hashes)
    holder = owner[start]
    _, one, back, times = np.unique(mix(phrase + holder.astype(np.uint64) * _ODD), return_index=True, return_inverse=True, return_counts=True)
    by_letter = np.bincount(back, np.add.reduceat(chance, start)) / times
    order = np.argsort(holder[one], kind="stable")
    one, times, by_letter = one[order], times[order], by_letter[order]
    bounds = pa.array(np.searchsorted(holder[one], np.arange(n + 1)), pa.int32())
    columns = [phrase[one].view(np.int64), times, np.where(learned[holder[one]], times, 0), by_letter]
    phrases = pa.StructArray.from_arrays(list(map(pa.array, columns)), ["phrase", "times", "own", "by_letter"])
    known = [np.bincount(owner, minlength=n), np.bincount(owner[listed], minlength=n), np.bincount(owner, logs, n)]
    return [*map(pa.array, known), rare, pa.ListArray.from_arrays(bounds, phrases)]


def score_texts(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text", book_words: int = BOOK_WORDS, mixer_share: int = MIXER_SHARE) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts plus one),
    ``score`` (log10 probability by the model) and ``bits_per_byte``.

    ``training`` marks the rows to learn from.  Keys may be of any type, repeated or null.
    """
    learned = documents.where(training).select(F.col(text).alias("text"))
    counts = saved(learned.mapInArrow(_count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words, passages = counts.where(F.col("kind") == WORD), counts.where(F.col("kind") == PHRASE)
    book, count, tokens, distinct = _frequent(words, book_words)
    n_phrases, n_distinct = passages.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    letters = np.ones(256, dtype=np.int64)
    for row in counts.where(F.col("kind") == LETTER).collect():
        letters[row["key"]] += row["n"]
    ends = int(_END_WORD.view(np.int64))
    guides = words.where(F.col("key") != ends).orderBy(F.desc("n"), "key").limit(GUIDE_WORDS).toArrow()["key"].to_numpy().view(np.uint64)
    code = LetterCode.of(letters)
    model = Model(book, count, guides, code, count_contexts(learned, code, guides), new_mixer())
    model.mixer = train_mixer(learned.where(F.pmod(F.xxhash64("text"), F.lit(mixer_share)) == 0), model)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            for texts in text_slices(batch["text"], COUNTED_BYTES):
                size = texts.ends - texts.starts
                own = slice(texts.first, texts.first + len(size))
                columns = [batch["row"][own], batch["id"][own], pa.array(size, pa.int64()), *_score(shared.value, texts, learned[own])]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_bytes", "n_tokens", "n_listed", "logs", "rare", "phrases"])

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    kind = f"row long, id {documents.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long, n_listed long, logs double, rare array<long>, phrases array<struct<phrase:long,times:long,own:long,by_letter:double>>"
    scored = saved(texts.mapInArrow(score, kind))

    rare = scored.select("row", F.explode("rare").alias("word")).join(words.select(F.col("key").alias("word"), "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    known = F.col("n_listed") + F.coalesce("n_rare", F.lit(0))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))

    # A phrase gives half of one sighting to the escape.
    total = F.lit(float(n_phrases + 1))
    seen = F.log10((F.coalesce("n", F.lit(0)) - F.col("own") - 0.5) / total)
    afresh = F.col("by_letter") + F.log10(F.lit(n_distinct / 2 + 1) / total)
    either = F.when(seen.isNull() | F.isnan(seen), afresh).otherwise(F.greatest(seen, afresh) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(seen - afresh))))
    phrases = scored.select("row", F.inline("phrases")).join(passages.select(F.col("key").alias("phrase"), "n"), "phrase", "left")
    phrases = phrases.groupBy("row").agg(F.sum(F.col("times") * either).alias("score"))

    return scored.select("row", "id", "n_bytes", "n_tokens", "n_listed", "logs").join(phrases, "row").join(rare, "row", "left").select(
        F.col("id").alias(key), "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score", (-F.col("score") * F.lit(float(np.log2(10))) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")
    )
