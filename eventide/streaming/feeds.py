"""Stateless and keyed-once streams with Spark's native exactly-once sinks.

* the printed integer stream, passed through to a folder;
* the Fibonacci service answering each request once;
* continuous ingest of landed JSON lines into a tuple table and a quarantine;
* a bounded preview of any stream (its first rows in arrival order).

Each keeps its progress in a checkpoint under its run folder; calling it
again with the same ``root`` resumes with no row lost or written twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from eventide.plans.fibonacci import answer
from eventide.plans.raw import classify, rejected_lines, typed_tuples
from eventide.schemas import RAW_TUPLES
from eventide.session import run_folder
from eventide.sinks.files import preview
from eventide.sources.tables import stream_table

# The final output of the integer feed is exactly its input, projected.
RANDOM_INT_FEED_SQL = "SELECT event_id, random_int, event_ms FROM int_events"


def drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def random_int_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every tuple of the integer stream, unchanged, appended to a folder
    (Spark's file sink: its commit log makes the output exactly once)."""
    root = root or run_folder(spark, "random_int_feed")
    feed = stream_table(spark, tables_dir, "int_events").select("event_id", "random_int", "event_ms")
    query = (
        feed.writeStream.format("parquet")
        .option("path", f"{root}/output")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return spark.read.schema(feed.schema).parquet(f"{root}/output")


def fibonacci_replies_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Answer requests as they arrive, each request_id once.

    ``dropDuplicates(["request_id"])`` keeps the ids seen so far in the
    checkpointed state store, so a repeated log row is ignored whenever it
    arrives; for very large id sets use the RocksDB state store provider.
    """
    root = root or run_folder(spark, "fibonacci_replies_stream")
    reqs = stream_table(spark, tables_dir, "fib_requests").dropDuplicates(["request_id"])
    replies = answer(reqs).select("request_id", "n", "fib", "label")
    query = (
        replies.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/output")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return spark.read.schema(replies.schema).parquet(f"{root}/output")


_INGEST_COMMIT = "batch_id bigint, attempt string"


class _RawIngest:
    """foreachBatch body: each attempt writes fresh ``tuples/`` and
    ``quarantine/`` folders, then a commit row naming the attempt.  Nothing is
    deleted; readers take the first committed attempt of each batch."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool):
        self.root = root
        self.done = {} if fresh else committed_attempts(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.done:
            return  # replayed after it was committed
        attempt = f"{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        classified = classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed_tuples(classified).write.parquet(f"{self.root}/tuples/{attempt}")
            rejected_lines(classified).write.parquet(f"{self.root}/quarantine/{attempt}")
        finally:
            classified.unpersist()
        commit = spark.createDataFrame([(batch_id, attempt)], _INGEST_COMMIT).coalesce(1)
        commit.write.parquet(f"{self.root}/commits/{attempt}")
        self.done[batch_id] = attempt


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    try:
        rows = (
            spark.read.schema(_INGEST_COMMIT)
            .option("recursiveFileLookup", "true")
            .parquet(f"{root}/commits")
            .collect()
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    first: dict[int, str] = {}
    for r in sorted(rows, key=lambda r: r["attempt"]):
        first.setdefault(r["batch_id"], r["attempt"])
    return first


def read_committed(spark: SparkSession, root: str, kind: str, schema, done: dict | None = None) -> DataFrame:
    attempts = committed_attempts(spark, root) if done is None else done
    paths = [f"{root}/{kind}/{a}" for a in attempts.values()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def raw_tuples_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parse arriving landed lines; valid tuples go to the tuple table and
    rejected lines, with their reason, to the quarantine table."""
    fresh = root is None
    root = root or run_folder(spark, "raw_tuples_stream_ingest")
    lines = stream_table(spark, tables_dir, "raw_tuples")
    ingest = _RawIngest(spark, root, fresh)
    query = (
        lines.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    schema = typed_tuples(classify(spark.createDataFrame([], lines.schema))).schema
    return read_committed(spark, root, "tuples", schema, ingest.done)


def raw_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table written by :func:`raw_tuples_stream_ingest`."""
    schema = rejected_lines(classify(spark.createDataFrame([], RAW_TUPLES))).schema
    return read_committed(spark, root, "quarantine", schema)


class _FirstRows:
    """foreachBatch body keeping the first ``rows`` rows seen so far in
    ``order_by`` order: each batch merges its own top rows with the previous
    top rows (a top-k per task, then one small merge), so the state never
    exceeds ``rows`` rows whatever the stream's size."""

    def __init__(self, spark: SparkSession, root: str, rows: int, order_by, schema, fresh: bool):
        self.root, self.rows, self.order_by, self.schema = root, rows, list(order_by), schema
        self.done = {} if fresh else committed_attempts(spark, root)

    def current(self, spark: SparkSession) -> DataFrame:
        return read_committed(spark, self.root, "top", self.schema, dict(sorted(self.done.items())[-1:]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.done:
            return
        attempt = f"{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        merged = preview(self.current(spark).unionByName(batch.select(*self.schema.fieldNames())), self.rows, self.order_by)
        merged.coalesce(1).write.parquet(f"{self.root}/top/{attempt}")
        spark.createDataFrame([(batch_id, attempt)], _INGEST_COMMIT).coalesce(1).write.parquet(
            f"{self.root}/commits/{attempt}"
        )
        self.done[batch_id] = attempt


def stream_preview(
    spark: SparkSession,
    stream: DataFrame,
    rows: int = 20,
    order_by=("received_at", "event_id"),
    root: str | None = None,
) -> DataFrame:
    """The first ``rows`` rows of a stream in ``order_by`` order, kept current
    as batches arrive (bounded state; resumable from ``root``)."""
    fresh = root is None
    root = root or run_folder(spark, "stream_preview")
    keeper = _FirstRows(spark, root, rows, order_by, stream.schema, fresh)
    query = (
        stream.writeStream.foreachBatch(keeper)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return preview(keeper.current(spark), rows, order_by)
