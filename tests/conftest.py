from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.schemas import TABLES
from eventide.session import build_session

T0 = 1_700_000_000_000


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="eventide-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="eventide-tests-"),
    )
    yield session
    session.stop()


_ARROW = {
    "LongType()": pa.int64(),
    "IntegerType()": pa.int32(),
    "StringType()": pa.string(),
    "TimestampType()": pa.timestamp("us", tz="UTC"),
}


def arrow_schema(table: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[repr(f.dataType)]) for f in TABLES[table].fields])


def write_table(folder: str, table: str, rows: list[dict], suffix: str = "") -> str:
    """Write rows as ``<folder>/<table><suffix>.parquet`` (a single file)."""
    schema = arrow_schema(table)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{table}{suffix}.parquet"))
    return folder


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def op_rows(events: list[tuple[int | None, int | None]], source: int = 7, arrival: list[int] | None = None) -> list[dict]:
    """op_events rows for ``(operation, event_ms)`` pairs; arrival order is the
    list order unless ``arrival`` gives explicit arrival milliseconds."""
    rows = []
    for i, (op, ms) in enumerate(events):
        arrive = arrival[i] if arrival else T0 + i * 10
        rows.append(
            {
                "event_id": 1000 + i,
                "source_id": source,
                "operation": op,
                "event_ms": ms,
                "received_at": ts(arrive),
                "attempt": 1,
            }
        )
    return rows


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="eventide-case-")
