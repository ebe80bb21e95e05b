"""The printed integer stream on stored data: a bounded, deterministic preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sinks.files import preview
from eventide.sources.tables import read_table

# DuckDB statement of the preview over the int_events table.
RANDOM_INT_PREVIEW_SQL = """
SELECT event_id, random_int, event_ms, received_at FROM int_events
ORDER BY received_at, event_id LIMIT 20
"""


def random_int_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` tuples in arrival order (received_at, event_id).

    Rows equal in both keys are identical copies, so the result does not
    depend on file layout or partitioning.  The limit is the feature: a
    top-k that scans the table once and keeps ``rows`` per task.
    """
    ints = read_table(spark, tables_dir, "int_events").select("event_id", "random_int", "event_ms", "received_at")
    return preview(ints, rows, order_by=("received_at", "event_id"))
