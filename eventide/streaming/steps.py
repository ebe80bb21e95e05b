"""Window steps for :class:`eventide.streaming.engine.ArrivalOrderStream`.

A row becomes final once the watermark passes it: every future on-time event
lies at or above the watermark, so a trailing window ending below it, or a
fixed window whose end is at or below it, can no longer change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.fixed_windows import window_partials
from eventide.operators.trailing import repeat_by_count, trailing_totals
from eventide.schemas import OP_EVENTS
from eventide.streaming.engine import WindowStep

_SUMMARY_FIELDS = [
    T.StructField("sumOfOperations", T.LongType()),
    T.StructField("beginningTimestamp", T.LongType()),
    T.StructField("endTimestamp", T.LongType()),
]
_SUMMARY = [f.name for f in _SUMMARY_FIELDS]


def _field(name: str) -> T.StructField:
    return next(f for f in OP_EVENTS.fields if f.name == name)


class TrailingStep(WindowStep):
    """Per-event trailing windows.  State: on-time events no older than one
    window below the watermark (history for later windows) plus the events
    still waiting for the watermark, each with an ``emitted`` flag."""

    def __init__(
        self,
        length_ms: int = 5000,
        by: Sequence[str] = (),
        threshold: int | None = None,
        keep: Sequence[str] = (),
        output_format: str = "parquet",
    ):
        self.length_ms = int(length_ms)
        self.by = list(by)
        self.threshold = threshold
        self.keep = list(keep)
        self.output_format = output_format
        cols = list(dict.fromkeys([*self.keep, *self.by, "operation", "event_ms"]))
        self.columns = cols
        self.state_schema = T.StructType([_field(c) for c in cols] + [T.StructField("emitted", T.BooleanType())])
        out = list(dict.fromkeys([*self.keep, *self.by]))
        self.output_schema = T.StructType([_field(c) for c in out] + _SUMMARY_FIELDS)

    def advance(self, state, ontime, watermark, flushing):
        fresh = ontime.select(*self.columns).withColumn("emitted", F.lit(False))
        rows = state.select(*self.columns, "emitted").unionByName(fresh)
        due = F.lit(True) if flushing else (
            F.col("event_ms") < F.lit(watermark) if watermark is not None else F.lit(False)
        )
        rows = rows.withColumn("_due", ~F.col("emitted") & due)
        key = [*self.by, "event_ms"]
        per_ms = rows.groupBy(*key).agg(
            F.sum(F.col("operation").cast("bigint")).alias("total"),
            F.count(F.when(F.col("_due"), 1)).alias("events"),
        )
        totals = trailing_totals(per_ms, self.length_ms, self.by).where(F.col("events") > 0)
        if self.threshold is not None:
            totals = totals.where(F.col("sumOfOperations") > self.threshold)
        out_cols = list(dict.fromkeys([*self.keep, *self.by]))
        if self.keep:
            emitted = rows.where(F.col("_due")).select(*dict.fromkeys([*self.keep, *key])).join(
                totals.select(*key, *_SUMMARY), on=key
            )
        else:
            emitted = repeat_by_count(totals)
        emitted = emitted.select(*out_cols, *_SUMMARY)
        horizon = (
            F.col("event_ms") >= F.lit(watermark - (self.length_ms - 1)) if watermark is not None else F.lit(True)
        )
        new_state = rows.where(horizon).select(
            *self.columns, (F.col("emitted") | F.col("_due")).alias("emitted")
        )
        return emitted, new_state


class FixedWindowStep(WindowStep):
    """Tumbling or hopping windows.  State: partial summaries of the windows
    that are still open (end above the watermark), with an ``emitted`` flag."""

    def __init__(
        self,
        length_ms: int,
        slide_ms: int | None = None,
        by: Sequence[str] = (),
        output_format: str = "parquet",
    ):
        self.length_ms = int(length_ms)
        self.slide_ms = int(slide_ms or length_ms)
        self.by = list(by)
        self.output_format = output_format
        keys = [_field(c) for c in self.by] + [T.StructField("window_start", T.LongType())]
        self.output_schema = T.StructType(keys + _SUMMARY_FIELDS)
        self.state_schema = T.StructType(keys + _SUMMARY_FIELDS + [T.StructField("emitted", T.BooleanType())])

    def advance(self, state, ontime, watermark, flushing):
        key = [*self.by, "window_start"]
        fresh = window_partials(ontime, self.length_ms, self.slide_ms, self.by).withColumn("emitted", F.lit(False))
        merged = state.unionByName(fresh).groupBy(*key).agg(
            F.sum("sumOfOperations").alias("sumOfOperations"),
            F.min("beginningTimestamp").alias("beginningTimestamp"),
            F.max("endTimestamp").alias("endTimestamp"),
            F.max(F.col("emitted").cast("int")).cast("boolean").alias("emitted"),
        )
        end = F.col("window_start") + F.lit(self.length_ms)
        closed = end <= F.lit(watermark) if watermark is not None else F.lit(False)
        due = ~F.col("emitted") & (F.lit(True) if flushing else closed)
        merged = merged.withColumn("_due", due)
        emitted = merged.where(F.col("_due")).select(*key, *_SUMMARY)
        new_state = merged.where(~closed).select(*key, *_SUMMARY, (F.col("emitted") | F.col("_due")).alias("emitted"))
        return emitted, new_state
