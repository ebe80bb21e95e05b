"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept as a compressed table in the shared
    checkpoint folder, where a lost executor cannot take it away."""
    folder = run_folder(frame.sparkSession, "saved")
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def saved_meanwhile(frame: DataFrame) -> Iterator[DataFrame]:
    """:func:`saved`, for a large table that the steps inside the ``with`` block use up.
    Its folder, made here, is removed at the end; keep what they compute before that."""
    spark, folder = frame.sparkSession, run_folder(frame.sparkSession, "saved")
    frame.write.option("compression", "zstd").parquet(folder)
    try:
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node that has a link.

    Every round a node takes the smallest label among its neighbours', then
    that label's own label, so the rounds grow with the logarithm of the longest
    path.  All of the graph stays in tables.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = saved(both.union(both.select("other", "node")).where("node != other").distinct())
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("component"))
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        after = lower.join(roots, "component").select("node", F.least("component", "root").alias("component"))
        after = saved(after)
        if after.join(labels, ["node", "component"], "left_anti").isEmpty():
            return after
        labels = after
