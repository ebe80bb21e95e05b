"""The live application: alerts and the integer feed as one service.

Both flows read the landed tables as streams.  The alert flow appends alerts as JSON Lines
under ``<root>/alerts/output``; the feed appends every tuple of the second stream, unchanged,
under ``<root>/feed/output``.  The service keeps running while the input pauses.  If one flow
fails, the other is stopped and the error raised, so that a supervisor restarts both.

All progress is in the checkpoints under ``root``.  A service started again with the same root
and settings goes on where the last one stopped: it repeats no row, and windows that were
open then are completed by events that land later.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.schemas import INT_EVENTS
from eventide.session import run_folder
from eventide.sources.tables import stream_table
from eventide.streaming.engine import ArrivalOrderStream
from eventide.streaming.jobs import ROLLING_SUM_ALERTS_STREAM_SQL, event_stream
from eventide.streaming.steps import TrailingStep

# The same alerts over the whole table, with a minute's window, 5 s of lag and sums over 1000.
LIVE_ALERT_SERVICE_SQL = ROLLING_SUM_ALERTS_STREAM_SQL.replace("prior_max - 1000", "prior_max - 5000").replace("4999", "59999").replace("> 10", "> 1000")


@dataclass
class AlertService:
    """Both flows over ``tables_dir``, with their state under ``root`` (a shared folder)."""

    spark: SparkSession
    tables_dir: str
    root: str
    length_ms: int = 5000
    lag_ms: int = 1000
    threshold: int = 10
    max_files_per_trigger: int | None = None
    _queries: list[StreamingQuery] = field(default_factory=list, init=False, repr=False)

    def _alert_stream(self) -> ArrivalOrderStream:
        step = TrailingStep(self.length_ms, threshold=self.threshold, output_format="json")
        return event_stream(self.spark, f"{self.root}/alerts", step, self.lag_ms)

    def start(self) -> None:
        """Start both flows, or go on from their checkpoints."""
        operations, integers = (stream_table(self.spark, self.tables_dir, t, self.max_files_per_trigger) for t in ("op_events", "int_events"))
        self._queries = [self._alert_stream().run(operations, available_now=False)]
        sink = integers.writeStream.format("parquet").option("path", f"{self.root}/feed/output")
        self._queries.append(sink.option("checkpointLocation", f"{self.root}/feed/checkpoint").start())

    def catch_up(self) -> None:
        """Wait until both flows have taken in all that has landed so far."""
        for query in self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop both flows.  A batch that is cut short is done again after a restart."""
        for query in self._queries:
            query.stop()
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                # Some file systems report the interruption by the stop as an error of their own.
                if "java.lang.InterruptedException" not in str(error):
                    raise

    def run(self, told_to_stop: Callable[[], bool], every_s: float = 1.0) -> None:
        """Keep both flows running until ``told_to_stop()`` is true, asked ``every_s`` seconds."""
        self.start()
        try:
            while not told_to_stop():
                for query in self._queries:
                    if query.awaitTermination(every_s / len(self._queries)):
                        raise RuntimeError(f"a flow of the service ended by itself: {query.id}")
        finally:
            self.stop()

    def alerts(self, with_open: bool = False) -> DataFrame:
        """The alerts so far, each once; ``with_open`` adds those of windows that later
        events could still change.  For a stopped service."""
        stream = self._alert_stream()
        if not with_open:
            return stream.final_output()
        stream.flush()
        return stream.output()

    def feed(self) -> DataFrame:
        """The tuples of the second stream so far, each once."""
        return self.spark.read.schema(INT_EVENTS).parquet(f"{self.root}/feed/output")


def live_alert_service(
    spark: SparkSession, tables_dir: str, root: str | None = None, length_ms: int = 60_000, lag_ms: int = 5000, threshold: int = 1000
) -> DataFrame:
    """Run the service until it has taken in all that has landed, and return its alerts.
    Called again with the same ``root``, it goes on from there."""
    service = AlertService(spark, tables_dir, root or run_folder(spark, "live_alert_service"), length_ms, lag_ms, threshold)
    service.start()
    try:
        service.catch_up()
    finally:
        service.stop()
    return service.alerts(with_open=True)
