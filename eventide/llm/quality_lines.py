"""Text quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  A line is described by its own shape
(kinds of characters, word lengths, repeated words) and that of its neighbours,
and the chain learns how labels follow each other.  Exact forward-backward
marginals say how likely each line is good; their mean, weighted by the length
of the lines, is the quality of the text.  Training texts lend their label to
all of their lines.

A text without any line that holds a character (null, empty, only newlines)
scores the share of good texts seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import Texts, lower_ascii, mix, split_words, text_slices, word_hashes

#: Labelled texts used for training, and their bytes, on average at most.  Texts are chosen
#: by their hash, whatever their length.
SAMPLE_TEXTS = 6000
SAMPLE_BYTES = 16_000_000
#: A longer text counts as several chains in training, so that all of them take few steps.
CHAIN_LINES = 400
_SCALE = 1 << 20

_KINDS = 9
_KIND = np.full(256, 8)  # bytes of characters beyond ASCII
_KIND[:128] = 7  # other symbols
for _k, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".,;:'\"()-", b"!?", b"|/\\<>{}[]=_")):
    _KIND[list(_bytes)] = _k


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # of the features, for the label good
    links: np.ndarray  # of each pair of neighbouring labels
    prior: float


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-empty line, its length, and the text that it is in."""
    data = texts.data
    filled = data != 0x0A
    before = np.zeros_like(filled)
    before[1:] = filled[:-1]
    before[texts.starts[texts.starts < texts.ends]] = False
    starts = np.flatnonzero(filled & ~before)
    if not len(starts):
        return np.zeros((0, 0)), starts, starts
    line = np.cumsum(filled & ~before) - 1
    n = len(starts)
    kinds = np.bincount((line * _KINDS + _KIND[data])[filled], minlength=n * _KINDS).reshape(n, _KINDS)
    length = kinds.sum(axis=1)
    owner = np.searchsorted(texts.ends, starts, side="right")

    words = split_words(texts)
    own = line[words.starts]
    hashes = word_hashes(lower_ascii(data), words)
    count = np.maximum(np.bincount(own, minlength=n), 1)
    again = np.zeros(len(own), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])
    distinct = np.unique(mix(hashes + own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    shape = np.column_stack(
        [
            np.sqrt(kinds / length[:, None]),
            np.log(length),
            np.log(count),
            length / count / 10,
            np.bincount(own[again], minlength=n) / count,
            np.bincount(own[distinct], minlength=n) / count,
        ]
    )
    same = owner[1:] == owner[:-1]
    above, below = np.zeros_like(shape), np.zeros_like(shape)
    above[1:][same] = shape[:-1][same]
    below[:-1][same] = shape[1:][same]
    alone = np.zeros((n, 2))
    alone[1:, 0], alone[:-1, 1] = same, same
    return np.column_stack([shape, shape**2, above, below, alone]), length, owner


def _steps(owner: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The first line of each text, texts with the most lines first, and how
    many texts have more than 0, 1, 2, ... lines."""
    _, first, lines = np.unique(owner, return_index=True, return_counts=True)
    order = np.argsort(-lines, kind="stable")
    return first[order], np.searchsorted(-lines[order], -np.arange(lines.max()), side="left").tolist()


def marginals(scores: np.ndarray, links: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair
    of neighbouring labels.  ``scores``: log-odds of good from the features."""
    first, active = _steps(owner)
    emit = np.zeros((len(scores), 2))
    emit[:, 1] = scores
    ahead = emit.copy()
    for k, n in enumerate(active[1:], 1):
        at = first[:n] + k
        past = ahead[at - 1]
        ahead[at] += np.logaddexp(past[:, :1] + links[0], past[:, 1:] + links[1])
    back = np.zeros_like(emit)
    pairs = np.zeros((2, 2))
    for k in range(len(active) - 1, 0, -1):
        at = first[: active[k]] + k
        onward = emit[at] + back[at]
        both = onward[:, None, :] + links
        back[at - 1] = np.logaddexp(both[:, :, 0], both[:, :, 1])
        joint = ahead[at - 1][:, :, None] + both
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    total = ahead + back
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -700, 700))), pairs


def chains(owner: np.ndarray) -> np.ndarray:
    """Number of the chain that each line belongs to: its text, or a stretch of a long one."""
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    place = np.arange(len(owner)) - np.repeat(starts, np.diff(starts, append=len(owner)))
    return np.cumsum(place % CHAIN_LINES == 0) - 1


def fit(features: np.ndarray, owner: np.ndarray, good: np.ndarray, rounds: int = 250, decay: float = 1e-3) -> QualityModel:
    """Maximise the likelihood of the lines' labels.  ``good``: label per line."""
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.clip((features - centre) / spread, -6, 6)
    same = owner[1:] == owner[:-1]
    seen = np.bincount(good[:-1][same] * 2 + good[1:][same], minlength=4).reshape(2, 2)
    x = np.column_stack([x, np.ones(len(x))])
    state = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    texts = len(np.unique(owner))
    for k in range(1, rounds + 1):
        chance, pairs = marginals(x @ state[:-4], state[-4:].reshape(2, 2), owner)
        slope = np.concatenate([x.T @ (chance - good), (pairs - seen).ravel()]) / texts + decay * state
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        state -= 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return QualityModel(centre, spread, state[:-4], state[-4:].reshape(2, 2), 0.5)


def train(labelled: DataFrame, text: str = "text", label: str = "quality", sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit the chain to texts labelled 1 (good) or 0 (bad).

    ``sample_texts`` and ``SAMPLE_BYTES`` bound the texts that reach the driver.  Rows without a
    text or label are left out; without any row, every text scores 0.5.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    n, mean, size = known.agg(F.count("*"), F.avg("label"), F.sum(F.octet_length("text").cast("long"))).first()
    none = QualityModel(np.zeros(1), np.ones(1), np.zeros(2), np.zeros((2, 2)), 0.5 if mean is None else float(mean))
    if not n:
        return none
    share = min(_SCALE, sample_texts * _SCALE // n, SAMPLE_BYTES * _SCALE // max(size, 1))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(_SCALE)) < share).toArrow().combine_chunks()
    parts, own, labels = [], [], []
    if sample.num_rows:
        column = sample["text"].combine_chunks()
        label_of = sample["label"].to_numpy()
        for texts in text_slices(column):
            features, _, owner = line_features(texts)
            if len(owner):
                parts.append(features)
                own.append(owner + texts.first)
                labels.append(label_of[owner + texts.first])
    if not parts:
        return none
    model = fit(np.concatenate(parts), chains(np.concatenate(own)), np.concatenate(labels))
    model.prior = none.prior
    return model


def quality_scores(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Quality of each text of a column, 0 to 1."""
    out = np.full(len(column), model.prior)
    if len(model.weights) < 3:
        return out
    for texts in text_slices(column):
        features, length, owner = line_features(texts)
        if len(owner):
            x = np.clip((features - model.centre) / model.spread, -6, 6)
            chance, _ = marginals(x @ model.weights[:-1] + model.weights[-1], model.links, owner)
            total = np.bincount(owner, weights=length)
            some = np.flatnonzero(total)
            out[texts.first + some] = np.bincount(owner, weights=chance * length)[some] / total[some]
    return np.clip(out, 0, 1)


def quality(model: QualityModel, text: Column | str) -> Column:
    """Probability that a text is good."""

    @F.arrow_udf("double")
    def score(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array(quality_scores(model, texts))

    return score(text)
