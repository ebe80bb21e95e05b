"""Row filters and projections of the tuple flow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_positive(df: DataFrame, value_col: str = "operation") -> DataFrame:
    """Tuples whose value is non-null and greater than zero, unchanged."""
    return df.where(F.col(value_col) > 0)


def complete(df: DataFrame, value_col: str = "operation", time_col: str = "event_ms") -> DataFrame:
    """Tuples with both a value and an event time (others cannot be windowed)."""
    return df.where(F.col(value_col).isNotNull() & F.col(time_col).isNotNull())


def window_events(df: DataFrame, value_col: str = "operation", time_col: str = "event_ms") -> DataFrame:
    """The events a window counts: complete tuples with a positive value."""
    return df.where(F.col(time_col).isNotNull() & (F.col(value_col) > 0))


def above_threshold(df: DataFrame, threshold: int = 10, sum_col: str = "sumOfOperations") -> DataFrame:
    """Summaries whose sum strictly exceeds ``threshold``."""
    return df.where(F.col(sum_col) > threshold)


def project(df: DataFrame, schema: T.StructType, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s fields in order, cast to their types; ``mapping``
    renames target fields to source columns (``{"timestamp": "event_ms"}``)."""
    mapping = dict(mapping or {})
    return df.select(
        *[F.col(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
