"""Requests that time out, watched live.

A request times out when no reply to it is stamped within a second of its send, the pause
after which its master sends again.  Sends and replies are two streams, each in the order of
its own times; either may run ahead of the other.  A timeout is reported as soon as the reply
stream has passed that second, while the reply is still outstanding, and a reply that comes
later closes the report.

Every batch writes fresh folders under ``root`` and then a commit row that names them, so a
batch that is replayed after a failure reports nothing twice.  What is carried from batch to
batch are only requests without a reply and replies without a request.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources.tables import stream_table
from eventide.streaming.feeds import committed_attempts, drain, read_committed

PAUSE_US = 1_000_000

LIVE_REQUEST_TIMEOUTS_SQL = """
SELECT DISTINCT request_id, master_id, n, worker_id, sent_at, replied_at AS answered_at
FROM fib_requests WHERE replied_at IS NULL OR replied_at > sent_at + INTERVAL 1 SECOND
"""

_SEND = "request_id bigint, master_id string, n int, worker_id string, sent_at timestamp"
_SIGNAL = f"{_SEND}, replied_at timestamp"
_CARRIED = f"{_SIGNAL}, reported boolean"
_REPORT = f"{_SEND}, answered_at timestamp, closes boolean"
_COMMIT = "batch_id bigint, attempt string, replies_until_us bigint"


class RequestWatch:
    """foreachBatch body over sends and replies, at most one of each for a request."""

    def __init__(self, spark: SparkSession, root: str, pause_us: int = PAUSE_US):
        self.root, self.pause_us = root, pause_us
        self.done = committed_attempts(spark, root)
        self.replies_until = None
        if self.done:
            commits = spark.read.schema(_COMMIT).option("recursiveFileLookup", "true").parquet(f"{root}/commits")
            self.replies_until = commits.agg(F.max("replies_until_us")).first()[0]

    def _carried(self, spark: SparkSession) -> DataFrame:
        return read_committed(spark, self.root, "carried", _CARRIED, dict(sorted(self.done.items())[-1:]))

    def _overdue(self, at_us: Column) -> Column:
        return F.coalesce(at_us > F.unix_micros("sent_at") + self.pause_us, F.lit(False))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.done:
            return  # replayed after it was committed
        attempt = f"{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        batch.select("request_id", "master_id", "n", "worker_id", "sent_at", "replied_at").write.parquet(f"{self.root}/signals/{attempt}")
        signals = spark.read.schema(_SIGNAL).parquet(f"{self.root}/signals/{attempt}")
        seen = [signals.agg(F.max(F.unix_micros("replied_at"))).first()[0], self.replies_until]
        until = max((at for at in seen if at is not None), default=None)

        known = self._carried(spark).unionByName(signals.withColumn("reported", F.lit(False)))
        requests = known.groupBy("request_id").agg(*[F.max(c).alias(c) for c in known.columns if c != "request_id"])
        at = F.coalesce(F.unix_micros("replied_at"), F.lit(until).cast("bigint"))
        requests = requests.withColumn("overdue", self._overdue(at))
        news = requests.where("(overdue and not reported) or (reported and replied_at is not null)")
        news = news.withColumnsRenamed({"replied_at": "answered_at", "reported": "closes"}).drop("overdue")
        news.write.parquet(f"{self.root}/reports/{attempt}")
        carried = requests.where("sent_at is null or replied_at is null").withColumn("reported", F.expr("reported or overdue")).drop("overdue")
        carried.write.parquet(f"{self.root}/carried/{attempt}")
        spark.createDataFrame([(batch_id, attempt, until)], _COMMIT).coalesce(1).write.parquet(f"{self.root}/commits/{attempt}")
        self.done[batch_id], self.replies_until = attempt, until

    def timeouts(self, spark: SparkSession, consumed: bool = False) -> DataFrame:
        """One row for each request that timed out, with ``answered_at`` once a reply closed it.

        ``consumed`` says that nothing more is to come: requests still waiting for their
        second to pass then count too.
        """
        reports = read_committed(spark, self.root, "reports", _REPORT, self.done)
        closed = reports.where("closes").select("request_id", F.col("answered_at").alias("closed_at"))
        found = reports.where("not closes").join(closed, "request_id", "left").withColumn("answered_at", F.coalesce("answered_at", "closed_at"))
        # A reply from before the second was over, read out of order, withdraws the report.
        found = found.where(F.col("answered_at").isNull() | self._overdue(F.unix_micros("answered_at"))).drop("closes", "closed_at")
        if consumed:
            waiting = self._carried(spark).where("sent_at is not null and not reported")
            found = found.unionByName(waiting.withColumnRenamed("replied_at", "answered_at").drop("reported"))
        return found


def watch_requests(spark: SparkSession, sends: DataFrame, replies: DataFrame, root: str) -> RequestWatch:
    """Take in all that both streams hold so far, going on from what ``root`` has seen.

    Rows that repeat a request's send or reply are dropped, whenever they arrive.
    """
    both = sends.unionByName(replies, allowMissingColumns=True).withColumn("is_reply", F.col("replied_at").isNotNull())
    watch = RequestWatch(spark, root)
    query = both.dropDuplicates(["request_id", "is_reply"]).writeStream.foreachBatch(watch)
    drain(query.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return watch


def live_request_timeouts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Requests of the service's log that were not answered in time, and when each was after all."""
    sends = stream_table(spark, tables_dir, "fib_requests").select("request_id", "master_id", "n", "worker_id", "sent_at")
    replies = stream_table(spark, tables_dir, "fib_requests").select("request_id", "replied_at").where("replied_at is not null")
    return watch_requests(spark, sends, replies, root or run_folder(spark, "live_request_timeouts")).timeouts(spark, consumed=True)
