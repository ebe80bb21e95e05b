"""Runs of the request masters: what became of each task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.as_of import latest_mark
from eventide.sources.tables import read_table

RUN_TASK_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM fib_requests WHERE n IS NOT NULL),
s AS (SELECT r.*, (SELECT u.run_id FROM fib_runs u WHERE u.master_id = r.master_id AND u.started_at <= r.sent_at
                   ORDER BY u.started_at DESC, u.run_id DESC LIMIT 1) AS run_id FROM r)
SELECT master_id, run_id, n, count(*)::BIGINT AS sends, min(sent_at) AS first_sent_at, min(replied_at) AS answered_at,
       first(worker_id ORDER BY replied_at, request_id) FILTER (WHERE replied_at IS NOT NULL) AS worker_id,
       (epoch_us(min(replied_at)) - epoch_us(min(sent_at)))::BIGINT AS wait_us
FROM s GROUP BY master_id, run_id, n
"""


def run_task_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task (``n``) of each run: how often it was sent, who answered first and after
    how long.  A request belongs to the latest run that its master had started by then."""
    requests = read_table(spark, tables_dir, "fib_requests").where("n is not null").distinct()
    runs = read_table(spark, tables_dir, "fib_runs")
    tasks = latest_mark(requests, runs, "master_id", "sent_at", "started_at", "run_id").groupBy("master_id", "run_id", "n")
    answer = F.when(F.col("replied_at").isNotNull(), F.struct("replied_at", "request_id", "worker_id"))
    found = tasks.agg(F.count(F.lit(1)).alias("sends"), F.min("sent_at").alias("first_sent_at"), F.min(answer).alias("answer"))
    return found.select(
        "master_id", "run_id", "n", "sends", "first_sent_at", F.col("answer.replied_at").alias("answered_at"), "answer.worker_id",
        (F.unix_micros("answer.replied_at") - F.unix_micros("first_sent_at")).alias("wait_us"),
    )
