"""Spark session helpers and the job work area.

Jobs that write output (alerts, quarantine, versioned tables, stream
checkpoints) place it under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; on a cluster
the library never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "eventide",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Landed JSON lines can be tens of KB each: keep Arrow batches small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a ``local[...]`` session without the setting gets a fresh private
    folder (it has no cluster to share with); on a cluster the setting is
    required.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        sc = None
    root = spark.conf.get("spark.checkpoint.dir", None)
    if sc is not None:
        root = sc.getCheckpointDir() or root
        if not root and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS/S3/ABFS) so jobs can write output and stream checkpoints"
        )
    return root.rstrip("/")


def parallelism(spark: SparkSession, default: int = 200) -> int:
    """The session's default parallelism (task slots), for sizing splits."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", str(default)))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/eventide/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
