"""Batch and streaming readers for the landed tables.

Tables live as ``<tables_dir>/<name>.parquet``.  Both readers apply the
explicit schema from :mod:`eventide.schemas`, so column pruning and filter
pushdown reach the Parquet scan and types never depend on the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table as a batch DataFrame with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one landed table as a stream.  The table is one file or a folder of
    part files; later landings can also come as ``<name>-<anything>.parquet``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}{{,-*}}.parquet")
