"""Language identification by prediction by partial matching.

Each language has a context tree: counts of the bytes that follow every context
of up to two bytes.  A context predicts its next byte from its own counts and
gives the share of its *escape* (distinct followers over followers plus
distinct followers) to the next shorter context, down to a uniform choice.  The
statistics are frozen after training, and the trees are small enough to write
out as one table of code lengths per language, so a text costs one table row
per byte.  The language with the shortest exact code length wins.

Texts are compared in lower-case ASCII.  A null text, or one without a letter,
is ``und`` with score 0.  Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import lower_ascii, text_slices

UNDETERMINED = "und"
#: Training texts of each language, on average at most; chosen by a hash of the text.
SAMPLE_TEXTS = 4000
_SCALE = 1 << 20


@dataclass
class LanguageModel:
    """``bits[codes of two context bytes and the next byte]``: code length of
    that byte in each language.  ``symbols``: the code of each byte."""

    languages: list[str]
    symbols: np.ndarray
    bits: np.ndarray


def _grams(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Each byte's code with those of the two before it; code 0 stands before a text."""
    one = np.zeros_like(codes)
    one[1:] = codes[:-1]
    some = starts < ends
    one[starts[some]] = 0
    two = np.zeros_like(codes)
    two[1:] = one[:-1]
    two[starts[some]] = 0
    return (two * size + one) * size + codes


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for texts in text_slices(batch.filter(pc.equal(batch["lang"], lang))["text"]):
                # Code 0 is the start of a text, so bytes count from 1.
                codes = lower_ascii(texts.data).astype(np.int64) + 1
                grams, n = np.unique(_grams(codes, texts.starts, texts.ends, 257), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams, pa.int64()), pa.array(n, pa.int64())], ["lang", "gram", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Context trees of every language that ``labelled`` names.

    ``sample_texts`` bounds the texts taken of each language.  Rows without a
    text or a language are left out.  The counts that reach the driver are at
    most 2^24 a language, whatever the input.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(_SCALE, sample_texts * _SCALE // n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(_SCALE)) < share[F.col("lang")])
    counts = chosen.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return build_model(sorted(sizes), counts["lang"].to_numpy(), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def build_model(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Write the context trees out as a table of code lengths."""
    last = gram % 257
    seen = np.unique(last)
    size = len(seen) + 2  # the start of a text, bytes that training never met, and the rest
    symbols = np.ones(257, dtype=np.int64)
    symbols[0] = 0
    symbols[seen] = np.arange(2, size)
    gram = (symbols[gram // 257**2] * size + symbols[gram // 257 % 257]) * size + symbols[last]
    bits = np.empty((size**3, len(languages)), dtype=np.float32)
    for k, name in enumerate(languages):
        own = lang == name
        counts = np.bincount(gram[own], weights=n[own], minlength=size**3).reshape(size, size, size)
        chance = np.full(size, 1 / (size - 1))
        for level in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            total, followers = level.sum(axis=-1, keepdims=True), (level > 0).sum(axis=-1, keepdims=True)
            weight = np.maximum(total + followers, 1)
            escape = np.where(total > 0, followers / weight, 1)
            chance = level / weight + escape * chance
        bits[:, k] = -np.log2(chance).ravel()
    return LanguageModel(languages, symbols[1:], bits)


def code_lengths(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Bits that each text takes in each language."""
    size = round(len(model.bits) ** (1 / 3))
    out = np.zeros((len(column), len(model.languages)))
    for texts in text_slices(column):
        if len(texts.data):
            codes = model.symbols[lower_ascii(texts.data)]
            bits = model.bits[_grams(codes, texts.starts, texts.ends, size)]
            some = np.flatnonzero(texts.starts < texts.ends)
            out[texts.first + some] = np.add.reduceat(bits, texts.starts[some], axis=0, dtype=np.float64)
    return out


def identify(model: LanguageModel, text: Column | str) -> Column:
    """``lang_pred``; ``score``, its share of the total probability of the text
    under all languages; ``bits_per_byte``, its code length (null for ``und``)."""

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if not model.languages:
                letters = np.zeros(len(texts), dtype=bool)
            bits = code_lengths(model, texts) if letters.any() else np.zeros((len(texts), 1))
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            score = 1 / np.exp2(-np.minimum(bits - least[:, None], 1000)).sum(axis=1)
            length = np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 1)
            names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(least / length, mask=~letters)],
                ["lang_pred", "score", "bits_per_byte"],
            )

    return predict(text)
