"""Seeded, partition-independent generators of tuples and requests.

Useful for load tests and fixtures: every value is a hash of (seed, row id),
so the output is identical whatever the partition count or executor layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(seed: int, row_id: Column, bound: int) -> Column:
    # First 32 bits of md5("<seed>:<id>") as an unsigned integer, reduced mod bound.
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % bound).cast("int")


def generate_events(
    spark: SparkSession,
    rows: int,
    value_col: str = "operation",
    bound: int = 100,
    seed: int = 42,
    start_ms: int = 1_700_000_000_000,
    step_ms: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` tuples ``(value_col INT, timestamp BIGINT)``: a uniform integer
    in ``[0, bound)`` and an event time ``start_ms + id * step_ms``."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return ids.select(
        _uniform(seed, F.col("id"), bound).alias(value_col),
        (F.lit(start_ms) + F.col("id") * step_ms).alias("timestamp"),
    )


def generate_event_stream(
    spark: SparkSession,
    rows_per_second: int,
    value_col: str = "operation",
    bound: int = 100,
    seed: int = 42,
) -> DataFrame:
    """A live source of ``(value_col, timestamp)`` tuples at a fixed rate, with
    values hashed from the rate source's sequence number."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(
        _uniform(seed, F.col("value"), bound).alias(value_col),
        F.unix_millis(F.col("timestamp")).alias("timestamp"),
    )


def request_sequence(spark: SparkSession, rows: int, start: int = 0) -> DataFrame:
    """The requests ``n = start, start + 1, ...`` as an ``n INT`` column."""
    return spark.range(start, start + rows).select(F.col("id").cast("int").alias("n"))
