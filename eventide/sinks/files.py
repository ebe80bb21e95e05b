"""File sinks.

Output goes to a directory of part files written by the executors in
parallel (no single-file funnel through one task).  ``mode`` is passed to
Spark unchanged and defaults to ``errorifexists``: replacing earlier output is
the caller's explicit choice, never a side effect of the library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_lines(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """One JSON object per line, fields in column order, integers in plain decimal."""
    writer = df.write.mode(mode).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines output back with an explicit schema."""
    return spark.read.schema(schema).json(path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def preview(df: DataFrame, rows: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``rows`` rows in ``order_by`` order, as a DataFrame.

    Planned as a top-k (each task keeps its best ``rows``, one task merges
    them), so the cost does not grow with the table beyond one scan.
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]) if order_by else df
    return ordered.limit(rows)
