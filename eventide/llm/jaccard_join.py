"""Documents that share most of their word n-grams.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold.  The join groups documents before it compares any:

1. N-grams get one order for the whole corpus, those with a rare word first.
   A set's *prefix*, its first ``n - ceil(t * n) + 1`` n-grams, must meet the
   prefix of every set it is linked with.
2. Documents that agree in size, prefix and fingerprint form one group, however
   many copies there are; only groups go on.
3. Groups that share a prefix n-gram are paired if their sizes and *parity
   sketches* allow it.  A sketch holds, for each of 512 cells, whether an odd
   number of n-grams fell there, so two sketches differ in no more cells than
   the sets differ in n-grams.  No linked pair is lost.
4. The remaining pairs are expanded to their n-gram sets and verified exactly.
   Classes are built from a few pairs of each group first; after that, only pairs
   between classes are left to verify, so a class of near copies costs no square
   of its size.

Letters A-Z are lower-cased; words are runs of anything but ASCII white space.
A text with fewer words than an n-gram has is one n-gram; a null text, or one
without words, has none and is linked with nothing, not even its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, saved, saved_meanwhile
from eventide.llm.membership import perhaps_in
from eventide.llm.text import Texts, lower_ascii, mix, split_words, text_slices, word_hashes

_CELL_BITS = 20
_SKETCH_LONGS = 8
_SKETCH = [f"s{k}" for k in range(_SKETCH_LONGS)]
_HASH_BITS = 57
_PACKED_BYTES = 6
#: Partners of a group that are tried before classes are joined.
_PARTNERS = 2
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def word_classes(texts: DataFrame) -> np.ndarray:
    """How common words are: the bit length of the count of each cell of a hash
    table of fixed size.  It only orders n-grams, so words that share a cell
    cost a little time, never a link."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CELL_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                total += np.bincount(_cells(word_hashes(lower_ascii(part.data), split_words(part))), minlength=len(total))
        cell = np.flatnonzero(total > 3)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    counts = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    classes = np.zeros(1 << _CELL_BITS, dtype=np.uint8)
    classes[counts["cell"].to_numpy(np.int64)] = np.log2(counts["n"].to_numpy(np.float64)).astype(np.uint8) + 1
    return classes


def shingle_sets(texts: Texts, size: int, classes: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, in the order of the corpus."""
    words = split_words(texts)
    hashes = word_hashes(lower_ascii(texts.data), words)
    common = classes[_cells(hashes)]
    gram, rarest = np.zeros_like(hashes), common.copy()
    for k in range(size):
        gram = mix(gram * _ODD + np.roll(hashes, -k))
        rarest = np.minimum(rarest, np.roll(common, -k))
    codes = (rarest.astype(np.int64) << _HASH_BITS) | (gram >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    bounds = np.searchsorted(words.owner, np.arange(len(texts.starts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(codes[a : b - size + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole * _ODD + h]))[0]
            yield np.array([int(common[a:b].min()) << _HASH_BITS | int(whole >> np.uint64(64 - _HASH_BITS))], dtype=np.int64)
        else:
            yield np.zeros(0, dtype=np.int64)


def _packed(grams: np.ndarray) -> bytes:
    """A set in five to six bytes an n-gram: the low 48 bits in order, as steps
    from one to the next, whose highest bytes are nearly all zero and compress."""
    steps = np.diff(np.sort(grams & ((1 << 8 * _PACKED_BYTES) - 1)), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8)[:, :_PACKED_BYTES].T.tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(_PACKED_BYTES, -1)
    steps = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    steps[:, :_PACKED_BYTES] = planes.T
    return np.cumsum(steps.view(np.int64).ravel())


def _sketch(grams: np.ndarray) -> np.ndarray:
    odd = np.bincount(grams & (_SKETCH_LONGS * 64 - 1), minlength=_SKETCH_LONGS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(key: str, size: int, percent: int, classes: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sizes, prints, prefixes, sketches = [], [], [], []
                with np.errstate(over="ignore"):
                    for grams in shingle_sets(part, size, classes):
                        n = len(grams)
                        sizes.append(n)
                        prints.append(int(mix(grams.view(np.uint64) + _ODD).sum(dtype=np.uint64).view(np.int64)))
                        prefixes.append(grams[: n - (percent * n + 99) // 100 + 1] if n else grams)
                        sketches.append(_sketch(grams))
                ids = batch[key].slice(part.first, len(sizes))
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
                prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes)))
                sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * _SKETCH_LONGS, pa.int32()), pa.array(np.concatenate(sketches)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), prefix, sketch], ["id", "n", "print", "prefix", "sketch"])

    return describe


def verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int, classes: np.ndarray) -> DataFrame:
    """The pairs (a, b) of ``documents`` ids whose whole n-gram sets are similar enough."""
    spark = pairs.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    shared = spark.sparkContext.broadcast(classes)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                grams = [_packed(g) for g in shingle_sets(part, size, shared.value)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(part.first, len(grams)), pa.array(grams, pa.binary())], ["id", "grams"])

    needed = documents.where(perhaps_in(ids, "id", F.col("id"))).join(ids.distinct(), "id", "left_semi")
    grams = needed.mapInArrow(sets, "id long, grams binary")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = _unpacked(x), _unpacked(y)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    with saved_meanwhile(grams) as grams:
        left = grams.select(F.col("id").alias("a"), F.col("grams").alias("left"))
        right = grams.select(F.col("id").alias("b"), F.col("grams").alias("right"))
        return saved(pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b"))


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches let a group and its ``other`` reach the threshold."""
    n, other = F.col("n"), F.col("other.n")
    spare = n + other - 2 * F.ceil(percent * (n + other) / (100 + percent))
    differ = sum((F.bit_count(F.col(s).bitwiseXOR(F.col(f"other.{s}"))) for s in _SKETCH), F.lit(0))
    return (100 * F.least(n, other) >= percent * F.greatest(n, other)) & (differ <= spare)


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``component_id`` (the smallest key
    that links reach, its own included) and ``n_copies``, the documents with the
    very same set.

    ``size``: words of an n-gram; ``percent``: least similarity, in hundredths.
    Keys are integers; rows that repeat a key count as one document if their
    texts agree.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    classes = word_classes(documents)
    described = documents.mapInArrow(_describe("id", size, percent, classes), "id long, n long, print long, prefix array<long>, sketch array<long>")
    described = saved(described)
    groups = saved(described.where("n > 0").groupBy("n", "print").agg(F.min("id").alias("a"), F.count("*").alias("copies"), F.min_by("prefix", "id").alias("prefix"), F.min_by("sketch", "id").alias("sketch")))

    grams = groups.select("a", "n", F.explode("prefix").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("n_groups")).where("n_groups > 1").select("gram")
    shared = saved(shared)
    held = grams.where(perhaps_in(shared, "gram", F.col("gram"))).join(shared, "gram").join(groups.select("a", *[F.col("sketch")[k].alias(s) for k, s in enumerate(_SKETCH)]), "a")
    held = saved(held)

    # First a few partners of each group, picked by chance.  They join nearly all
    # that belongs together, so that large classes need no more than this.
    chance = Window.partitionBy("gram").orderBy(F.xxhash64("gram", "a"), "a")
    some = held.withColumn("other", F.lag(F.struct("a", "n", *_SKETCH)).over(chance)).where(_may_link(percent))
    picked = F.slice(F.array_sort(F.collect_set(F.struct(F.xxhash64("a", "other.a").alias("order"), F.col("other.a").alias("b")))), 1, _PARTNERS)
    pairs = some.groupBy("a").agg(picked.alias("picked")).select("a", F.explode("picked.b").alias("b"))
    pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = verified(pairs, documents, size, percent, classes)
    # Then all pairs that would join two classes.
    classed = held.join(connected_components(links).withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    other = classed.select("gram", F.struct("a", "n", *_SKETCH).alias("other"), F.col("component").alias("other_component"))
    apart = (F.col("component") < F.col("other_component")) & _may_link(percent)
    pairs = saved(classed.join(other, "gram").where(apart).select("a", F.col("other.a").alias("b")).distinct())
    links = links.union(verified(pairs, documents, size, percent, classes))
    labels = connected_components(links).select(F.col("node").alias("a"), "component")
    named = groups.select("n", "print", "a", "copies").join(labels, "a", "left").select("n", "print", "copies", F.coalesce("component", "a").alias("component"))
    return described.select("id", "n", "print").join(named, ["n", "print"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"), F.coalesce("copies", F.lit(1)).alias("n_copies")
    )
