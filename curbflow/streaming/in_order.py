"""Streaming jobs whose output depends on the order of individual records.

Spark's built-in aggregations and watermarks advance once per micro-batch, so their output would depend
on batch boundaries, and `transformWithState` would send all rides for a key to one task. These jobs
instead order each batch by offset, across tasks, and resume from the state that the previous batch
saved to a table. Batches must arrive in offset order; an out-of-order batch fails the job.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when, zeroifnull

from curbflow.functions.columns import floor_to_multiple
from curbflow.operators.ordered import (
    OrderedGroups,
    max_before,
    count_before,
    sum_before,
)
from curbflow.operators.rides import timed
from curbflow.scratch import cached
from curbflow.sinks.console import Sink
from curbflow.sinks.tables import Table
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import StreamJob

WINDOW_SECS = 5

# Sentinel offset for state rows unioned into a batch, so that they sort before all rides.
_STATE_OFFSET = -(2**63)

log = logging.getLogger(__name__)


class OutOfOrderError(RuntimeError):
    """Raised when a micro-batch contains an offset at or below the highest processed offset."""


def offset_range_aggregates() -> list[Column]:
    """Return aggregate expressions for a micro-batch's minimum and maximum offsets."""
    return [F.min("msg_offset"), F.max("msg_offset")]


def validate_next_position(table: Table, batch: DataFrame | Observation) -> dict:
    """Check that a micro-batch follows the previous one, and return the offset metadata to commit with it.

    Pass an observation of the batch's `offset_range_aggregates` instead of its rows to avoid a scan.
    """
    committed_offset = table.notes().get("highest_offset")
    min_offset, max_offset = (
        batch.get.values()
        if isinstance(batch, Observation)
        else batch.agg(*offset_range_aggregates()).first()
    )
    if None not in (committed_offset, min_offset) and min_offset <= committed_offset:
        raise OutOfOrderError(
            f"offset {min_offset} came after offset {committed_offset}; feed files in offset order,"
            " and merge the partitions of a topic first"
        )
    return {} if max_offset is None else {"highest_offset": max_offset}


class CountChangelog(StreamJob):
    """Emits a changelog of each taxi's count of rides with a non-null total.

    Each update retracts the old count and adds the new one. Changes go to the `changes` table and any `sinks`.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, sinks: Sequence[Sink] = ()
    ):
        super().__init__(spark, folder)
        schema = (
            "msg_offset bigint, is_add boolean, medallion string, count_total bigint"
        )
        self.changes = self.append_only_table("changes", schema)
        self.counts = self.keyed_table(
            "counts", "medallion string, counted bigint", ["medallion"]
        )
        self.sinks = sinks

    def transform(self, rides: DataFrame) -> DataFrame:
        return rides.select(
            "medallion",
            col("total").isNotNull().cast("bigint").alias("counted"),
            "msg_offset",
        )

    def write(self, batch: DataFrame, label: str) -> None:
        if self.counts.has_written(label):
            return
        with cached(batch):
            offset_metadata = validate_next_position(self.counts, batch)
            stored_counts = self.counts.read(
                matching=batch.select("medallion").distinct()
            )
            rows = batch.unionByName(
                stored_counts.withColumn("msg_offset", lit(_STATE_OFFSET))
            )
            self.changes.append(self._changes(rows), label)
            for sink in self.sinks:
                sink.append(self.changes.read_written(label), label)
            self.counts.append(
                rows.groupBy("medallion").agg(F.sum("counted").alias("counted")),
                label,
                **offset_metadata,
            )

    @staticmethod
    def _changes(rows: DataFrame) -> DataFrame:
        """Build the changelog rows. A taxi's first ride emits an addition, even for a count of 0, and no retraction."""
        return (
            OrderedGroups(rows, ["medallion"], ["msg_offset"])
            .annotate(old_count=sum_before("counted"), earlier=count_before())
            .filter(col("msg_offset") != _STATE_OFFSET)
            .filter("counted = 1 OR earlier = 0")
            .selectExpr(
                "*",
                "stack(2, false, old_count, true, old_count + counted) AS (is_add, count_total)",
            )
            .filter("is_add OR earlier > 0")
        )

    def result(self) -> DataFrame:
        return self.changes.read()


class ClosedWindows(StreamJob):
    """Counts rides in five-second tumbling windows of drop-off time, with zero allowed lateness.

    A window is finalized and emitted as soon as a ride falls in a later window; late rides for it are
    dropped. Only the latest window is ever open, so the state is a single row.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.closed = self.append_only_table(
            "closed", "window_start timestamp, window_end timestamp, rides bigint"
        )
        self.open = self.table("open", "window_s bigint, rides bigint, late bigint")

    def transform(self, rides: DataFrame) -> DataFrame:
        return timed(rides, "dropoff").select(
            floor_to_multiple("dropoff_s", WINDOW_SECS).alias("window_s"), "msg_offset"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        if self.open.has_written(label):
            return
        window_start = col("window_s")
        with cached(batch), cached(self._tallies(batch)) as window_counts:
            offset_metadata = validate_next_position(self.open, batch)
            latest_start, late_count = window_counts.agg(
                F.max(window_start), zeroifnull(F.sum("late"))
            ).first()
            bounds = {
                "window_start": window_start,
                "window_end": window_start + WINDOW_SECS,
            }
            closed_windows = window_counts.filter(
                (window_start < latest_start) & (col("rides") > 0)
            )
            self.closed.append(
                closed_windows.withColumns(
                    {name: timestamp_seconds(secs) for name, secs in bounds.items()}
                ),
                label,
            )
            self.open.replace(
                window_counts.filter(window_start == latest_start).withColumn(
                    "late", lit(late_count)
                ),
                label,
                **offset_metadata,
            )
        log.info("%d rides dropped as late so far", late_count)

    def _tallies(self, batch: DataFrame) -> DataFrame:
        """Count on-time (`rides`) and `late` rides per window, including the currently open window."""
        state = self.open.read().withColumn("msg_offset", lit(_STATE_OFFSET))
        rows = state.unionByName(batch.withColumns({"rides": lit(1), "late": lit(0)}))
        is_late = col("window_s") < col("newest_s")
        return (
            OrderedGroups(rows, [], ["msg_offset"])
            .annotate(newest_s=max_before("window_s"))
            .groupBy("window_s")
            .agg(
                F.sum(when(is_late, 0).otherwise(col("rides"))).alias("rides"),
                F.sum(when(is_late, 1).otherwise(col("late"))).alias("late"),
            )
        )

    def late_rides(self) -> int:
        """Return the number of rides dropped because their window had already closed."""
        state = self.open.read().first()
        return state.late if state else 0

    def result(self) -> DataFrame:
        return self.closed.read()


def count_by_medallion_changelog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit the ride count per taxi as a per-record changelog of additions and retractions."""
    return CountChangelog(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )


def closed_dropoff_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count rides in five-second drop-off windows, emitting each once as it closes and dropping late rides."""
    return ClosedWindows(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )
