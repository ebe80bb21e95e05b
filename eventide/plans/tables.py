"""Curated tables kept current by the arrival days of their input.

Each arrival day of the input is reduced to *partials*: sums, counts, least and
greatest values by the table's key.  The partials of all days combine to the
table, so a day can be applied again, in any order, without touching the others.
A run compares every day's row count and checksum with the log and applies only
days that are new or have changed.

The rows of a day can land in several deliveries, which may repeat each other.  Its
distinct rows are kept with their number of copies, and a delivery adds the rows and
copies that were not there yet.  So days that land in parts, in any order, give the same
table as days that land at once, and a repeated delivery changes nothing.

Every run writes to folders of its own; one log entry then names, for each day, the
run that counts.  A run that stops half-way leaves files that nothing reads, and the next
run starts afresh.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import day_of_instant, epoch_ms_to_timestamp, utc_day_of_ms
from eventide.operators.filters import window_events
from eventide.operators.fixed_windows import merge_partials, window_partials
from eventide.operators.trailing import repeat_by_count
from eventide.plans.delivery import quarantine_rows
from eventide.schemas import OP_EVENTS
from eventide.session import run_folder
from eventide.sinks.files import write_table
from eventide.sources.tables import read_table

OPERATIONS_COLUMNS = [
    "event_id",
    "source_id",
    "operation",
    "event_ms",
    "event_time",
    "event_day",
    "first_received_at",
    "deliveries",
]

# DuckDB statement of the curated operations table built from op_events.
INGEST_OPERATIONS_SQL = """
SELECT event_id, max(source_id) AS source_id, max(operation) AS operation, max(event_ms) AS event_ms,
       make_timestamptz(max(event_ms) * 1000) AS event_time,
       CAST(make_timestamptz(max(event_ms) * 1000) AS DATE) AS event_day,
       min(received_at) AS first_received_at, count(*)::BIGINT AS deliveries
FROM op_events WHERE operation IS NOT NULL AND event_ms IS NOT NULL GROUP BY event_id
"""

# DuckDB statement of the per-source one-minute summary the upserts converge to.
TUMBLING_SUMMARY_UPSERT_SQL = """
SELECT source_id, (event_ms // 60000) * 60000 AS window_start, CAST(sum(operation) AS BIGINT) AS sumOfOperations,
       min(event_ms) AS beginningTimestamp, max(event_ms) AS endTimestamp
FROM op_events WHERE operation > 0 AND event_ms IS NOT NULL GROUP BY 1, 2
"""


APPLIED_DAYS = "arrival_day string, run_id string, turn bigint, input_rows bigint, checksum bigint"


def applied_days(spark: SparkSession, table_dir: str) -> dict[str, Row]:
    """The log entry that counts of each arrival day."""
    try:
        rows = spark.read.schema(APPLIED_DAYS).option("recursiveFileLookup", "true").parquet(f"{table_dir}/_log").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["arrival_day"]: r for r in sorted(rows, key=lambda r: (r["turn"], r["run_id"]))}


def apply_days(spark: SparkSession, table_dir: str, rows: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Merge ``rows`` (with an ``arrival_day``) into those held of each day, and write the
    ``outputs`` of the days that changed, each computed from all rows of such a day."""
    done = applied_days(spark, table_dir)
    checksum = F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 31)))
    found = rows.groupBy("arrival_day").agg(F.count("*").alias("n"), checksum.alias("checksum")).collect()
    changed = [r for r in found if r["arrival_day"] not in done or (done[r["arrival_day"]]["input_rows"], done[r["arrival_day"]]["checksum"]) != (r["n"], r["checksum"])]
    if not changed:
        return
    run_id, turn = uuid.uuid4().hex[:12], max([0, *(r["turn"] for r in done.values())]) + 1
    of_days = F.col("arrival_day").isin([r["arrival_day"] for r in changed])
    landed = rows.where(of_days).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    held = landed
    if any(r["arrival_day"] in done for r in changed):
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in landed.schema if f.name != "arrival_day")
        earlier = read_days(spark, table_dir, "rows", fields).where(of_days).select(*landed.columns)
        held = landed.union(earlier).groupBy(*rows.columns).agg(F.max("copies").alias("copies"))
    write_table(held.withColumn("run_id", F.lit(run_id)), f"{table_dir}/rows/{run_id}")
    held = repeat_by_count(spark.read.schema(held.schema).parquet(f"{table_dir}/rows/{run_id}"), "copies").drop("copies")
    for name, output in outputs.items():
        write_table(output(held).withColumn("run_id", F.lit(run_id)), f"{table_dir}/{name}/{run_id}")
    entries = spark.createDataFrame([(r["arrival_day"], run_id, turn, r["n"], r["checksum"]) for r in changed], APPLIED_DAYS)
    write_table(entries.coalesce(1), f"{table_dir}/_log/{run_id}")


def read_days(spark: SparkSession, table_dir: str, name: str, schema: str) -> DataFrame:
    """An output of all applied days."""
    days = applied_days(spark, table_dir)
    schema += ", arrival_day string, run_id string"
    if not days:
        return spark.createDataFrame([], schema)
    counts = F.create_map(*[F.lit(x) for day, r in days.items() for x in (day, r["run_id"])])
    paths = sorted({f"{table_dir}/{name}/{r['run_id']}" for r in days.values()})
    return spark.read.schema(schema).parquet(*paths).where(counts[F.col("arrival_day")] == F.col("run_id"))


_PARTIAL_OPERATIONS = "event_id bigint, source_id bigint, operation int, event_ms bigint, first_received_at timestamp, deliveries bigint"


def ingest_operations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean operations table from op_events, one row per event, partitioned by
    event day; rows with a null operation or event time go to quarantine.

    With the ``output_dir`` of earlier runs, the rows of ``op_events`` are merged into
    the table.  A run over input that it has seen before gives the same table.
    """
    out = output_dir or run_folder(spark, "ingest_operations")
    ops = read_table(spark, tables_dir, "op_events")
    by_day = ops.withColumn("arrival_day", day_of_instant("received_at").cast("string"))

    def partials(rows: DataFrame) -> DataFrame:
        clean = rows.where(F.col("operation").isNotNull() & F.col("event_ms").isNotNull())
        return clean.groupBy("arrival_day", "event_id").agg(
            F.max("source_id").alias("source_id"),
            F.max("operation").alias("operation"),
            F.max("event_ms").alias("event_ms"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )

    def rejected(rows: DataFrame) -> DataFrame:
        return quarantine_rows(rows).withColumn("arrival_day", day_of_instant("received_at").cast("string"))

    apply_days(spark, out, by_day, {"partials": partials, "quarantine": rejected})
    merged = read_days(spark, out, "partials", _PARTIAL_OPERATIONS).groupBy("event_id").agg(
        F.max("source_id").alias("source_id"),
        F.max("operation").alias("operation"),
        F.max("event_ms").alias("event_ms"),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    )
    table = merged.withColumns({"event_time": epoch_ms_to_timestamp("event_ms"), "event_day": utc_day_of_ms("event_ms")}).select(*OPERATIONS_COLUMNS)
    folder = f"{out}/operations/{uuid.uuid4().hex[:12]}"
    write_table(table, folder, partition_by=("event_day",))
    return spark.read.schema(table.schema).parquet(folder).select(*OPERATIONS_COLUMNS)


def operations_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows that :func:`ingest_operations` holds in quarantine under ``output_dir``."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OP_EVENTS.fields)
    return read_days(spark, output_dir, "quarantine", f"{fields}, reason string").drop("arrival_day", "run_id")


def tumbling_summary_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None, length_ms: int = 60_000) -> DataFrame:
    """Per-source one-minute summaries kept current as arrival days land: a day's
    window partials are computed again from all its rows, and all days' combine."""
    out = f"{output_dir or run_folder(spark, 'tumbling_summary_upsert')}/summary"
    by_day = read_table(spark, tables_dir, "op_events").withColumn("arrival_day", day_of_instant("received_at").cast("string"))
    apply_days(spark, out, by_day, {"partials": lambda rows: window_partials(window_events(rows), length_ms, by=("arrival_day", "source_id"))})
    columns = ["source_id", "window_start", "sumOfOperations", "beginningTimestamp", "endTimestamp"]
    held = read_days(spark, out, "partials", ", ".join(f"{c} bigint" for c in columns))
    return merge_partials(held.select(*columns), by=("source_id",)).select(*columns)
