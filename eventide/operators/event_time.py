"""Event time from epoch milliseconds, with Spark's watermark for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(
    df: DataFrame,
    time_col: str = "event_ms",
    lag_ms: int = 1000,
    out_col: str = "event_time",
) -> DataFrame:
    """Add ``out_col`` (a TIMESTAMP instant from epoch ms) and declare it the
    event time with a watermark lagging the greatest event time by ``lag_ms``.

    Spark advances this watermark once per micro-batch; the per-row rule of
    :mod:`eventide.operators.lateness` is the exact alternative.
    """
    stamped = df.withColumn(out_col, F.timestamp_millis(F.col(time_col)))
    return stamped.withWatermark(out_col, f"{int(lag_ms)} milliseconds")
