"""The Fibonacci service as batch jobs over the request log.

Requests are distinct ``request_id``s of fib_requests (a repeated log row is
one request).  Answers are a column expression, so answering runs in the scan
stage with no shuffle beyond the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import day_of_instant, millis_between
from eventide.functions.fibonacci import fibonacci, fibonacci_label
from eventide.session import run_folder
from eventide.sinks.files import write_table
from eventide.sources.tables import read_table

# DuckDB statements of the request-log reports over the fib_requests table.
_REQ = "(SELECT DISTINCT * FROM fib_requests)"

FIBONACCI_REPLIES_SQL = f"""
WITH RECURSIVE f(n, a, b) AS (
  SELECT 0, 0::HUGEINT, 1::HUGEINT
  UNION ALL SELECT n + 1, b, (a + b) % 18446744073709551616 FROM f WHERE n < 5000),
w AS (SELECT n, CASE WHEN a >= 9223372036854775808 THEN a - 18446744073709551616 ELSE a END::BIGINT AS fib FROM f),
r AS (SELECT request_id, n FROM {_REQ})
SELECT r.request_id, r.n, CASE WHEN r.n <= 1 THEN r.n::BIGINT ELSE w.fib END AS fib,
       CASE WHEN r.n IS NULL THEN NULL
            ELSE 'Fib ' || r.n || ': ' || CASE WHEN r.n <= 1 THEN r.n::BIGINT ELSE w.fib END END AS label
FROM r LEFT JOIN w ON w.n = r.n
"""

FIBONACCI_BY_WORKER_SQL = f"""
SELECT worker_id, count(*)::BIGINT AS requests, count(replied_at)::BIGINT AS replies,
       (count(*) - count(replied_at))::BIGINT AS unanswered
FROM {_REQ} WHERE worker_id IS NOT NULL GROUP BY worker_id
"""

UNANSWERED_REQUESTS_SQL = f"""
SELECT request_id, master_id, n, sent_at, worker_id FROM {_REQ} WHERE replied_at IS NULL
"""

RESENT_REQUESTS_SQL = f"""
SELECT request_id, master_id, n, sent_at, previous_request_id FROM (
  SELECT *, lag(n) OVER w AS prev_n, lag(request_id) OVER w AS previous_request_id
  FROM {_REQ} WINDOW w AS (PARTITION BY master_id ORDER BY sent_at, request_id))
WHERE n = prev_n
"""

REPLY_LATENCY_BY_WORKER_SQL = f"""
WITH l AS (SELECT worker_id, (epoch_us(replied_at) - epoch_us(sent_at)) / 1000.0 AS latency_ms
           FROM {_REQ} WHERE worker_id IS NOT NULL AND replied_at IS NOT NULL)
SELECT worker_id, count(*)::BIGINT AS replies, avg(latency_ms) AS mean_latency_ms,
       max(latency_ms) AS max_latency_ms, count(*) FILTER (WHERE latency_ms < 0)::BIGINT AS early_replies
FROM l GROUP BY worker_id
"""

REQUESTED_N_COUNTS_SQL = f"""
SELECT n, count(*)::BIGINT AS requests, count(replied_at)::BIGINT AS answered
FROM {_REQ} WHERE n IS NOT NULL GROUP BY n
"""

MASTER_PROGRESS_SQL = f"""
SELECT master_id, count(*)::BIGINT AS sends, count(replied_at)::BIGINT AS replies,
       max(n) FILTER (WHERE replied_at IS NOT NULL) AS highest_answered_n,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {_REQ} GROUP BY master_id
"""

OVERFLOW_REQUESTS_SQL = f"""
SELECT request_id, master_id, n, worker_id FROM {_REQ} WHERE n > 92
"""

WORKER_PEAK_BACKLOG_SQL = f"""
WITH r AS (SELECT * FROM {_REQ} WHERE worker_id IS NOT NULL AND replied_at > sent_at),
waiting AS (SELECT a.worker_id, a.sent_at, count(*)::BIGINT AS n
            FROM (SELECT DISTINCT worker_id, sent_at FROM r) a
            JOIN r b ON a.worker_id = b.worker_id AND b.sent_at <= a.sent_at AND b.replied_at > a.sent_at
            GROUP BY a.worker_id, a.sent_at)
SELECT worker_id, n AS peak_waiting, min(sent_at) AS peak_at FROM waiting
WHERE (worker_id, n) IN (SELECT (worker_id, max(n)) FROM waiting GROUP BY worker_id) GROUP BY worker_id, n
"""


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id (log copies are identical rows)."""
    return read_table(spark, tables_dir, "fib_requests").dropDuplicates(["request_id"])


def answer(reqs: DataFrame, n_col: str = "n") -> DataFrame:
    """Add ``fib`` and ``label``: the service's reply and the master's line."""
    return reqs.withColumn("fib", fibonacci(n_col)).withColumn("label", fibonacci_label(n_col, "fib"))


def fibonacci_replies(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer every logged request once and write the replies as a table."""
    replies = answer(requests(spark, tables_dir)).select("request_id", "n", "fib", "label")
    out = output_dir or run_folder(spark, "fibonacci_replies")
    write_table(replies, out)
    return spark.read.parquet(out)


def fibonacci_by_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends and replies per worker: how the load was split."""
    reqs = requests(spark, tables_dir).where(F.col("worker_id").isNotNull())
    out = reqs.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count("replied_at").alias("replies")
    )
    return out.withColumn("unanswered", F.col("requests") - F.col("replies"))


def worker_peak_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests each worker had waiting at one moment, and the first
    such moment.  A request waits from its send until just before its reply."""
    reqs = requests(spark, tables_dir).where("worker_id IS NOT NULL AND replied_at > sent_at")
    ends = F.array(
        F.struct(F.col("sent_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("replied_at").alias("at"), F.lit(-1).alias("step")),
    )
    steps = reqs.select("worker_id", F.explode(ends).alias("end")).groupBy("worker_id", "end.at").agg(F.sum("end.step").alias("step"))
    so_far = Window.partitionBy("worker_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = steps.withColumn("waiting", F.sum("step").over(so_far))
    peak = F.min(F.struct((-F.col("waiting")).alias("less"), "at")).alias("peak")
    return waiting.groupBy("worker_id").agg(peak).select(
        "worker_id", (-F.col("peak.less")).alias("peak_waiting"), F.col("peak.at").alias("peak_at")
    )


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that never got a reply."""
    reqs = requests(spark, tables_dir).where(F.col("replied_at").isNull())
    return reqs.select("request_id", "master_id", "n", "sent_at", "worker_id")


def _previous_request(reqs: DataFrame) -> DataFrame:
    """Add ``prev_n`` and ``previous_request_id``: the master's immediately
    preceding request by (sent_at, request_id).

    A master's requests are split by UTC day, so one busy master never lands in
    a single task; the first request of each day looks up the last request of
    the master's latest earlier day from a small per-(master, day) table.
    """
    order = ["sent_at", "request_id"]
    daily = reqs.withColumn("_day", day_of_instant("sent_at"))
    in_day = Window.partitionBy("master_id", "_day").orderBy(*order)
    stepped = daily.select(
        "*",
        F.lag("n").over(in_day).alias("_lag_n"),
        F.lag("request_id").over(in_day).alias("_lag_id"),
        (F.row_number().over(in_day) == 1).alias("_first"),
    )
    last_of_day = daily.groupBy("master_id", "_day").agg(
        F.max_by(F.struct("n", "request_id"), F.struct(*order)).alias("_last")
    )
    by_day = Window.partitionBy("master_id").orderBy("_day")
    carried = last_of_day.select(
        "master_id", "_day", F.lag("_last").over(by_day).alias("_carry")
    )
    joined = stepped.join(carried, on=["master_id", "_day"], how="left")
    return joined.select(
        *reqs.columns,
        F.when(F.col("_first"), F.col("_carry.n")).otherwise(F.col("_lag_n")).alias("prev_n"),
        F.when(F.col("_first"), F.col("_carry.request_id")).otherwise(F.col("_lag_id")).alias("previous_request_id"),
    )


def resent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends repeating the master's previous n (no reply came in time)."""
    reqs = _previous_request(requests(spark, tables_dir))
    resent = reqs.where(F.col("n") == F.col("prev_n"))
    return resent.select("request_id", "master_id", "n", "sent_at", "previous_request_id")


def _latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = requests(spark, tables_dir).where(F.col("replied_at").isNotNull())
    return reqs.withColumn("latency_ms", millis_between("replied_at", "sent_at"))


def reply_latency_by_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per worker: replies, mean and worst latency, replies stamped early."""
    lat = _latencies(spark, tables_dir).where(F.col("worker_id").isNotNull())
    return lat.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.count(F.when(F.col("latency_ms") < 0, 1)).alias("early_replies"),
    )


def reply_latency_quantiles(
    spark: SparkSession,
    tables_dir: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate latency quantiles over all answered requests."""
    lat = _latencies(spark, tables_dir)
    approx = lat.agg(F.percentile_approx("latency_ms", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return approx.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("latency_ms")))).select(
        F.col("quantile").cast("double"), F.col("latency_ms").cast("double")
    )


def requested_n_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each n was requested and answered."""
    reqs = requests(spark, tables_dir).where(F.col("n").isNotNull())
    return reqs.groupBy("n").agg(F.count(F.lit(1)).alias("requests"), F.count("replied_at").alias("answered"))


def master_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master: sends, replies, highest answered n and active period."""
    reqs = requests(spark, tables_dir)
    return reqs.groupBy("master_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count("replied_at").alias("replies"),
        F.max(F.when(F.col("replied_at").isNotNull(), F.col("n"))).alias("highest_answered_n"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def overflow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose 64-bit answer wraps around (n above 92)."""
    reqs = requests(spark, tables_dir).where(F.col("n") > 92)
    return reqs.select("request_id", "master_id", "n", "worker_id")


def master_reply_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels a master prints for its replies: within one run of a master,
    replies are numbered by a shared counter in the order they arrive, and the
    line shows that counter with the answer, ``Fib <counter>: <fib(n)>``.  Where
    a reply is slower than the resend interval the counter drifts from the n
    actually answered; ``counter_matches_n`` flags the rows where it does not.

    A run starts at a request for n = 0 whose preceding request (same master)
    was not for 0.  Run numbers come from a per-(master, day) running count plus
    the counts of the master's earlier days, and replies are numbered the same
    way per reply day, so a busy master or a long run is never one task.
    """
    reqs = _previous_request(requests(spark, tables_dir))
    starts = (F.col("n") == 0) & (F.col("prev_n").isNull() | (F.col("prev_n") != 0))
    reqs = reqs.withColumn("_start", F.coalesce(starts, F.lit(False)).cast("int")).withColumn(
        "_day", day_of_instant("sent_at")
    )
    in_day = Window.partitionBy("master_id", "_day").orderBy("sent_at", "request_id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reqs = reqs.withColumn("_starts_in_day", F.sum("_start").over(so_far))
    per_day = reqs.groupBy("master_id", "_day").agg(F.sum("_start").alias("_day_starts"))
    earlier_days = Window.partitionBy("master_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        "master_id", "_day", F.coalesce(F.sum("_day_starts").over(earlier_days), F.lit(0)).alias("_starts_before")
    )
    runs = reqs.join(per_day, on=["master_id", "_day"]).withColumn(
        "run", (F.col("_starts_before") + F.col("_starts_in_day")).cast("bigint")
    )
    replies = answer(runs.where(F.col("replied_at").isNotNull())).withColumn(
        "_reply_day", day_of_instant("replied_at")
    )
    # Reply counter: replies before this one in the same (master, run), split
    # by reply day so a long run is never one task.
    in_reply_day = Window.partitionBy("master_id", "run", "_reply_day").orderBy("replied_at", "request_id")
    replies = replies.withColumn("_nth_in_day", F.row_number().over(in_reply_day))
    per_reply_day = replies.groupBy("master_id", "run", "_reply_day").agg(F.count(F.lit(1)).alias("_day_replies"))
    earlier_reply_days = (
        Window.partitionBy("master_id", "run").orderBy("_reply_day").rowsBetween(Window.unboundedPreceding, -1)
    )
    per_reply_day = per_reply_day.select(
        "master_id",
        "run",
        "_reply_day",
        F.coalesce(F.sum("_day_replies").over(earlier_reply_days), F.lit(0)).alias("_replies_before"),
    )
    counted = replies.join(per_reply_day, on=["master_id", "run", "_reply_day"]).withColumn(
        "reply_index", (F.col("_replies_before") + F.col("_nth_in_day") - 1).cast("int")
    )
    return counted.select(
        "request_id",
        "master_id",
        "run",
        "reply_index",
        "n",
        "fib",
        fibonacci_label("reply_index", "fib").alias("label"),
        (F.col("reply_index") == F.col("n")).alias("counter_matches_n"),
    )
