"""Vectors in a few bytes, by product quantisation in whole numbers.

A vector is scaled to integers and cut into parts of equal length.  Every part
position has a codebook of a few entries, and a part is stored as the number of
its nearest entry.  Codebooks start as the parts of the first vectors; each round
assigns all parts and moves every entry to the mean of its own.

Parts and entries are compared after an integer *Walsh-Hadamard transform*, which
multiplies all squared distances by the padded length and gathers most of the
difference in the coefficients that change sign least often.  Squared differences are
added up in that order, and an entry is out once its sum passes the distance of
an entry already known.  No floating point takes part, so results do not depend on how
the table is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.vectors import as_matrix, is_finite

_ROWS = 2048


class Codebooks(NamedTuple):
    """``entries[part, number]`` are the integers of an entry.  ``length``: components
    of a vector; ``scale``: what they are multiplied by."""

    entries: np.ndarray
    length: int
    scale: int


def sequency_order(size: int) -> np.ndarray:
    """Coefficients of :func:`transformed`, those with the fewest changes of sign first."""
    signs = transformed(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(signs, axis=0) != 0).sum(axis=0), kind="stable")


def transformed(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; a power of two long."""
    out, step = rows, 1
    while step < rows.shape[-1]:
        pairs = out.reshape(*rows.shape[:-1], -1, 2, step)
        out = np.concatenate([pairs[..., :1, :] + pairs[..., 1:, :], pairs[..., :1, :] - pairs[..., 1:, :]], axis=-2).reshape(rows.shape)
        step *= 2
    return out


def _spectrum(parts: np.ndarray) -> np.ndarray:
    size = 1 << (parts.shape[-1] - 1).bit_length()
    padded = np.zeros((*parts.shape[:-1], size), dtype=np.int64)
    padded[..., : parts.shape[-1]] = parts
    return transformed(padded)[..., sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance; ties go to the first."""
    x, e = _spectrum(parts), _spectrum(entries)
    sums = (x[:, :1] - e[:, 0]) ** 2
    bound = ((x - e[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for k in range(1, x.shape[1]):
        sums += (x[row, k] - e[entry, k]) ** 2
        near = sums <= bound[row]
        row, entry, sums = row[near], entry[near], sums[near]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(sums, first) if len(first) else sums
    best = np.flatnonzero(sums == least[row])
    best = best[np.diff(row[best], prepend=-1) > 0]
    return entry[best], least // x.shape[1]


def _as_parts(vectors: pa.Array, parts: int, length: int, scale: int) -> np.ndarray:
    """Vectors as integers: row, part, place in the part.  Zeros fill the last parts if
    the length cannot be divided.  Values whose squared distances would not fit in 64
    bits are held at the largest that do (over a million for 64 components)."""
    size = -(-length // parts)
    most = isqrt((1 << 60) // (parts * size * (1 << (size - 1).bit_length())))
    out = np.zeros((len(vectors), parts * size), dtype=np.int64)
    out[:, :length] = np.clip(np.floor(as_matrix(vectors, length) * scale), -most, most)
    return out.reshape(-1, parts, size)


def _assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances: row, part."""
    found = [nearest_entries(parts[:, p], entries[p]) for p in range(parts.shape[1])]
    return np.stack([n for n, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, n_entries, size = books.entries.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, n_entries, size + 1), dtype=np.int64)
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                own = _as_parts(batch["vector"].slice(k, _ROWS), parts, books.length, books.scale)
                numbers, _ = _assign(own, books.entries)
                np.add.at(sums, (np.arange(parts), numbers), np.concatenate([own, np.ones((*numbers.shape, 1), np.int64)], axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    # As many rows as the codebooks have numbers reach the driver.
    found = rows.select("vector").mapInArrow(total, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * n_entries * (size + 1), dtype=np.int64)
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(parts, n_entries, size + 1)
    counts = sums[..., size:]
    return books._replace(entries=np.where(counts > 0, sums[..., :size] // np.maximum(counts, 1), books.entries))


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks of ``entries`` (256 at most) entries for each of ``parts`` parts.

    They start as the parts of the vectors with the smallest keys; with fewer vectors
    there are fewer entries.  Vectors that are null, empty or hold null or non-finite
    components take no part, nor do those of another length than the first one's.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(is_finite("vector"))
    length = rows.agg(F.min_by(F.size("vector"), F.struct("id", "vector")).alias("n")).first()["n"] or parts
    rows = rows.where(F.size("vector") == length)
    start = rows.orderBy("id", "vector").limit(entries).toArrow()["vector"].combine_chunks()
    books = Codebooks(_as_parts(start, parts, length, scale).transpose(1, 0, 2), length, scale)
    for _ in range(rounds if len(start) else 0):
        books = _moved(rows, books)
    return books


def encode(books: Codebooks, vector: str = "embedding") -> Column:
    """``code``, one byte for each part, and ``error``, the squared distance between the
    scaled vector and what the code stands for.  Null where :func:`train` leaves a
    vector out."""

    @F.arrow_udf("code binary, error long")
    def encoded(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for own in column:
            codes, errors = [], []
            fits = own.is_valid().to_numpy(zero_copy_only=False)
            usable = own.filter(pa.array(fits))
            for k in range(0, len(usable), _ROWS):
                numbers, distances = _assign(_as_parts(usable.slice(k, _ROWS), len(books.entries), books.length, books.scale), books.entries)
                codes += [row.tobytes() for row in numbers.astype(np.uint8)]
                errors.append(distances.sum(axis=1))
            place = pa.array(np.cumsum(fits) - 1, mask=~fits)
            columns = [pa.array(codes, pa.binary()).take(place), pa.array(np.concatenate([np.zeros(0, np.int64), *errors])).take(place)]
            yield pa.StructArray.from_arrays(columns, ["code", "error"], mask=pa.array(~fits))

    return encoded(F.when(is_finite(vector) & (F.size(vector) == books.length), F.col(vector)))


def decode(books: Codebooks, code: str = "code") -> Column:
    """The vector (``array<double>``) that a code stands for."""

    @F.arrow_udf("array<double>")
    def decoded(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for own in column:
            rows = [None if c is None else (books.entries[range(len(c)), list(c)].ravel()[: books.length] / books.scale).tolist() for c in own.to_pylist()]
            yield pa.array(rows, pa.list_(pa.float64()))

    return decoded(code)
