"""Base classes for streaming jobs: checkpoint and output locations, triggers, and idempotent replay."""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from curbflow.scratch import cached, resolve_job_folder
from curbflow.sinks.console import Sink
from curbflow.sinks.tables import AppendOnlyTable, KeyedTable, Table

TRIGGER_INTERVAL = "1 second"

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming query and the tables it maintains.

    All durable state is stored in `folder`, so a new instance with the same folder resumes where the
    previous one stopped. Without a folder, state lasts only for the lifetime of the application.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_job_folder(spark, folder)
        self.checkpoint = f"{self.folder}/checkpoint"
        # Counts of records dropped during the latest `drain`, keyed by reason.
        self.left_out = Counter()

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. Drop unused columns here, as `write` cannot prune them."""

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch. After a failure, this may be retried with the same rows and label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def table(self, name: str, schema: str, **options) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, **options)

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, **options)

    def append_only_table(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)

    def start(
        self, *streams: DataFrame, tick: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start a background query with trigger interval `tick`; with `tick=None`, process available input and stop."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is stable across restarts but changes with a new checkpoint, keeping labels unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.write(batch, f"{query_id}-{batch_id}")

        trigger = {"processingTime": tick} if tick else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.left_out = await_with_metrics(self.start(*streams, tick=None))
        if self.left_out:
            log.warning("%s left out: %s", type(self).__name__, dict(self.left_out))
        return self.result()


class AppendJob(StreamJob):
    """A streaming query that appends its rows to one table and to any `sinks`, such as the console."""

    schema: str

    def __init__(
        self, spark: SparkSession, folder: str | None = None, sinks: Sequence[Sink] = ()
    ):
        super().__init__(spark, folder)
        self.rows = self.open_table()
        self.sinks = sinks

    def open_table(self) -> AppendOnlyTable | KeyedTable:
        return self.append_only_table("rows", self.schema)

    def write(self, batch: DataFrame, label: str) -> None:
        if self.rows.has_written(label):
            # A replayed batch must still be evaluated to update the query's state store.
            batch.write.format("noop").mode("append").save()
        self.rows.append(batch, label)
        for sink in self.sinks:
            sink.append(
                self.rows.read_written(label).drop("_removed", "_version"), label
            )

    def result(self) -> DataFrame:
        return self.rows.read()


class UpsertJob(AppendJob):
    """A streaming aggregation, backed by Spark's state store, that upserts changed rows by `key`.

    Spark partially aggregates before the shuffle, so a hot key sends only one row per task.
    """

    output_mode = "update"
    key: Sequence[str]

    # DATE partition column for tables that gain a bounded number of keys per day. Excluded from results.
    by_day: str | None = None

    def open_table(self) -> KeyedTable:
        return self.keyed_table(
            "rows", self.schema, self.key, by_day=self.by_day, in_time_order=True
        )

    def write(self, batch: DataFrame, label: str) -> None:
        """Upsert the batch. Stateful queries lack AQE, so range partitioning coalesces small days and splits large ones."""
        if not self.by_day:
            super().write(batch, label)
            return
        with cached(batch):
            super().write(
                batch.repartitionByRange(self.by_day, xxhash64(*self.key)), label
            )

    def result(self) -> DataFrame:
        return self.rows.read().drop(self.by_day) if self.by_day else self.rows.read()


def await_with_metrics(query: StreamingQuery) -> Counter:
    """Wait for a query to terminate, summing its observed metrics and the `late_updates` dropped by a watermark.

    Spark retains progress only for recent micro-batches, so it is polled while the query runs. In an aggregation,
    a late update is a partial aggregate rather than an input row.
    """
    counts = Counter()
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(0.5)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id:
                last_batch_id = progress.batchId
                counts["late_updates"] += sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                for metrics in progress.observedMetrics.values():
                    counts.update(metrics.asDict())
    return +counts


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
