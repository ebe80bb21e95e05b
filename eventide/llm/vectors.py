"""Vector columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows in double precision, with zeros after their last component."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def runs_of(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """Batches cut where one of the columns changes."""
    for batch in batches:
        marks = [batch[c].to_numpy(zero_copy_only=False) for c in columns]
        changes = np.flatnonzero(np.any([m[1:] != m[:-1] for m in marks], axis=0)) + 1
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)]):
            if b > a:
                yield batch.slice(a, b - a)
