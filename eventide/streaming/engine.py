"""Arrival-order event-time streams on Structured Streaming.

The lateness rule is per row: an event is late when its event time is below
``M - lag``, ``M`` being the greatest event time among events that arrived
strictly before it.  Spark's own watermark moves once per micro-batch, so the
rule is applied inside ``foreachBatch`` with the same parallel operators the
batch jobs use, seeded with the maximum carried over from earlier batches.

Each micro-batch ``b``:

1. keeps the window events of the batch and marks late ones
   (:func:`eventide.operators.lateness.mark_late` with the carried ``M``);
2. hands the on-time events and the previous state to a *window step*, which
   returns the rows that became final (their windows can no longer change,
   because every future on-time event lies at or above the new watermark) and
   the new state (only what future rows can still touch: a bounded band of
   event time below the watermark, or the still-open windows);
3. writes outputs to ``output/<b>-<attempt>`` and ``late/<b>-<attempt>``, the
   state to ``state/<b>-<attempt>``, and finally a one-row commit record to
   ``commits/<b>-<attempt>`` with the new ``M`` and the batch's stage counts.

Every attempt writes fresh folders and nothing is ever deleted: readers use
only committed attempts, one per batch, so an attempt that died half-way is
ignored, and a batch Spark replays after it was committed is skipped.  A
restart from the checkpoint therefore neither loses nor repeats rows.  When the
input pauses, :meth:`ArrivalOrderStream.flush` writes what is still open to
``open/<b>.flush-<attempt>``.  Those rows count until more input arrives;
``output`` holds final rows only, each once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.lateness import mark_late

COMMIT = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("max_event_ms", T.LongType()),
        T.StructField("flushed", T.BooleanType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("late_events", T.LongType()),
        T.StructField("emitted_rows", T.LongType()),
    ]
)


class WindowStep:
    """How a stream turns on-time events into final rows and carried state."""

    state_schema: T.StructType
    output_schema: T.StructType
    output_format: str = "parquet"

    def advance(
        self, state: DataFrame, ontime: DataFrame, watermark: int | None, flushing: bool
    ) -> tuple[DataFrame, DataFrame]:
        raise NotImplementedError


@dataclass
class ArrivalOrderStream:
    """A per-row-lateness stream rooted at ``root`` (a shared folder)."""

    spark: SparkSession
    root: str
    step: WindowStep
    event_schema: T.StructType
    lag_ms: int = 1000
    per_row_watermark: bool = True
    time_col: str = "event_ms"
    fresh: bool = False  # the root was just created: nothing to resume from
    _known: list | None = field(default=None, init=False, repr=False)

    # ---- layout -------------------------------------------------------
    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _path(self, kind: str, version: str, attempt: str) -> str:
        return f"{self.root}/{kind}/{version}-{attempt}"

    # ---- bookkeeping --------------------------------------------------
    def commits(self) -> list:
        """Commit records, oldest first (read once, then kept in step with writes)."""
        if self._known is None:
            self._known = [] if self.fresh else self._read_commits()
        return list(self._known)

    def _read_commits(self) -> list:
        try:
            rows = (
                self.spark.read.schema(COMMIT)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.root}/commits")
                .collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        first = {}
        for r in sorted(rows, key=lambda r: (r["version"], r["attempt"])):
            first.setdefault(r["version"], r)
        return [first[v] for v in sorted(first)]

    def _previous(self, version: str):
        earlier = [c for c in self.commits() if c["version"] < version and not c["flushed"]]
        return earlier[-1] if earlier else None

    def _state(self, commit) -> DataFrame:
        if commit is None:
            return self.spark.createDataFrame([], self.step.state_schema)
        return self.spark.read.schema(self.step.state_schema).parquet(
            self._path("state", commit["version"], commit["attempt"])
        )

    def _write(self, df: DataFrame, kind: str, version: str, attempt: str, fmt: str = "parquet") -> None:
        df.write.mode("errorifexists").format(fmt).save(self._path(kind, version, attempt))

    def _commit(self, version: str, attempt: str, batch_id: int, max_ms, flushed: bool, counts: dict) -> None:
        row = (version, attempt, batch_id, max_ms, flushed, counts.get("input_rows"), counts.get("events"),
               counts.get("late_events"), counts.get("emitted_rows"))
        record = self.spark.createDataFrame([row], COMMIT)
        self._write(record.coalesce(1), "commits", version, attempt)
        known = [c for c in self.commits() if c["version"] != version]
        self._known = sorted(known + record.collect(), key=lambda r: r["version"])

    # ---- micro-batch --------------------------------------------------
    def events_of(self, batch: DataFrame) -> DataFrame:
        """The rows that count as events (override for other inputs)."""
        return batch.where(F.col(self.time_col).isNotNull() & (F.col("operation") > 0))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:010d}"
        if any(c["version"] == version for c in self.commits()):
            return  # replayed after it was committed: its output already counts
        attempt = uuid.uuid4().hex[:12]
        previous = self._previous(version)
        seed = previous["max_event_ms"] if previous else None
        seen = Observation(f"input_{batch_id}")
        batch = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
        events = self.events_of(batch).select(*self.event_schema.fieldNames())
        stored: list[DataFrame] = []

        def store(rows: DataFrame) -> DataFrame:
            stored.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
            return stored[-1]

        try:
            events = store(events)  # scanned for slicing, then shuffled and stored in arrival ranges
            if self.per_row_watermark:
                marked = mark_late(events, self.lag_ms, self.time_col, seed_ms=seed, store=store)
            else:
                wm = F.lit(seed - self.lag_ms if seed is not None else None).cast("bigint")
                marked = events.withColumn("watermark_ms", wm).withColumn(
                    "is_late", F.coalesce(F.col(self.time_col) < wm, F.lit(False))
                )
            # The batch's event statistics are observed while the late rows are
            # written: one pass over the cached rows serves both.
            observed = Observation(f"events_{batch_id}")
            late = marked.observe(
                observed,
                F.max(self.time_col).alias("m"),
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(F.col("is_late"), 1)).alias("late"),
            ).where(F.col("is_late")).drop("is_late")
            self._write(late, "late", version, attempt)
            stats = observed.get
            max_ms = max([v for v in (seed, stats.get("m")) if v is not None], default=None)
            watermark = max_ms - self.lag_ms if max_ms is not None else None
            ontime = marked.where(~F.col("is_late")).drop("is_late", "watermark_ms")
            emitted, state = self.step.advance(self._state(previous), ontime, watermark, flushing=False)
            written = Observation(f"output_{batch_id}")
            self._write(
                emitted.observe(written, F.count(F.lit(1)).alias("rows")),
                "output", version, attempt, self.step.output_format,
            )
            self._write(state, "state", version, attempt)
        finally:
            for rows in reversed(stored):
                rows.unpersist()
        counts = {
            "input_rows": seen.get.get("rows", 0),
            "events": stats["events"],
            "late_events": stats["late"],
            "emitted_rows": written.get.get("rows", 0),
        }
        self._commit(version, attempt, batch_id, max_ms, False, counts)

    def flush(self) -> None:
        """Input has ended for now: emit every row or window still open.

        The state stays as it is.  If more input comes, the next batch goes on
        from the last ordinary commit, and this output no longer counts."""
        commits = self.commits()
        if not commits or commits[-1]["flushed"]:
            return
        last = commits[-1]
        version = f"{last['version']}.flush"
        attempt = uuid.uuid4().hex[:12]
        empty = self.spark.createDataFrame([], self.event_schema)
        emitted, _ = self.step.advance(self._state(last), empty, None, flushing=True)
        written = Observation(f"flush_{last['batch_id']}")
        self._write(
            emitted.observe(written, F.count(F.lit(1)).alias("rows")),
            "open", version, attempt, self.step.output_format,
        )
        counts = {"input_rows": 0, "events": 0, "late_events": 0, "emitted_rows": written.get.get("rows", 0)}
        self._commit(version, attempt, last["batch_id"], last["max_event_ms"], True, counts)

    # ---- running ------------------------------------------------------
    def run(self, source: DataFrame, available_now: bool = True, flush: bool = True):
        """Consume ``source`` (a streaming DataFrame) from the checkpoint on.

        With ``available_now`` the call returns once all current input is
        processed (and flushed if ``flush``); otherwise the running
        ``StreamingQuery`` is returned.
        """
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if not available_now:
            return writer.start()
        writer.trigger(availableNow=True).start().awaitTermination()
        if flush:
            self.flush()
        return None

    def _committed(self, kind: str, schema: T.StructType, fmt: str, with_open: bool = False) -> DataFrame:
        commits = self.commits()
        paths = [self._path(kind, c["version"], c["attempt"]) for c in commits if not c["flushed"]]
        if with_open and commits and commits[-1]["flushed"]:
            paths.append(self._path("open", commits[-1]["version"], commits[-1]["attempt"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(fmt).load(paths)

    def output(self) -> DataFrame:
        """Every final row, and those of windows that were open when the input paused."""
        return self._committed("output", self.step.output_schema, self.step.output_format, with_open=True)

    def final_output(self) -> DataFrame:
        """Rows of closed windows only."""
        return self._committed("output", self.step.output_schema, self.step.output_format)

    def late(self, schema: T.StructType) -> DataFrame:
        """Every event the stream dropped as late, with its watermark."""
        return self._committed("late", schema, "parquet")

    def stage_counts(self) -> DataFrame:
        """Per-micro-batch stage counts, one row per committed batch or flush."""
        return self.spark.createDataFrame(self.commits(), COMMIT)
