"""Alert on drivers who pick up passengers during their mandatory rest break.

A pick-up starts a new shift unless it is within 20 hours of the current shift's start (12 hours of work
plus 8 of rest). Each start depends on the previous one, so one late ride can change all later starts,
which no window function can express. State is one row per driver and day holding the distinct pick-up
seconds (at most 86400). Tasks scan these rows in order and never load a driver's full history into memory.
"""

import sys
from bisect import bisect_right
from collections.abc import Collection, Iterator
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    sort_array,
    timestamp_seconds,
)

from curbflow.functions.times import HOUR, utc_date
from curbflow.operators.rides import timed
from curbflow.scratch import cached
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import StreamJob

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORK_SECS = 12 * HOUR
CYCLE_SECS = 20 * HOUR

# `carried` is the start of the shift active at midnight; `starts` holds it plus the day's own shift starts.
_DAY_SCHEMA = "licenseid string, day date, pickups array<bigint>, carried bigint, starts array<bigint>"


class RestAlerts(StreamJob):
    """Finds pick-ups more than 12 and at most 20 hours into a shift, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.days = self.keyed_table(
            "driver_days", _DAY_SCHEMA, ["licenseid", "day"], by_day="day"
        )

    def transform(self, rides: DataFrame) -> DataFrame:
        pickups = timed(rides.filter("licenseid IS NOT NULL"), "pickup")
        return pickups.select(
            "licenseid", utc_date("pickup_s").alias("day"), "pickup_s"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        incoming = batch.groupBy("licenseid", "day").agg(
            sort_array(collect_set("pickup_s")).alias("pickups"),
            lit(None).cast("bigint").alias("carried"),
        )
        if not self.days.days():
            self.days.append(_with_shift_starts(incoming), label)
            return
        with cached(incoming):
            changed_days = [
                row.day for row in incoming.select("day").distinct().collect()
            ]
            stored = self.days.read(
                _find_days_to_recompute(changed_days, self.days.days()),
                matching=incoming.select("licenseid"),
            )
            by_driver_day = incoming.unionByName(stored.drop("starts")).groupBy(
                "licenseid", "day"
            )
            merged = by_driver_day.agg(
                sort_array(array_distinct(flatten(collect_list("pickups")))).alias(
                    "pickups"
                ),
                F.max("carried").alias("carried"),
            )
            self.days.append(_with_shift_starts(merged), label)

    def result(self) -> DataFrame:
        return (
            self.days.read()
            .withColumn("pickup_s", explode("pickups"))
            .withColumn("start_s", explode("starts"))
            .select(
                "licenseid",
                timestamp_seconds("pickup_s").alias("pickup_at"),
                timestamp_seconds("start_s").alias("shift_start"),
                (col("pickup_s") - col("start_s") - WORK_SECS).alias("secs_over"),
            )
            .filter(col("secs_over").between(1, CYCLE_SECS - WORK_SECS))
        )


def _find_days_to_recompute(
    changed_days: Collection[date], stored_days: Collection[date]
) -> list[date]:
    """Return the stored days to recompute: each changed day, the day before, and the consecutive days after."""
    changed_ordinals = {day.toordinal() for day in changed_days}
    affected_ordinals = set()
    for day in sorted(changed_ordinals | {day.toordinal() for day in stored_days}):
        if day in changed_ordinals or day - 1 in affected_ordinals:
            affected_ordinals.add(day)
    return [
        day
        for day in stored_days
        if day.toordinal() in affected_ordinals
        or day.toordinal() + 1 in changed_ordinals
    ]


def _with_shift_starts(driver_days: DataFrame) -> DataFrame:
    sorted_days = driver_days.repartition("licenseid").sortWithinPartitions(
        "licenseid", "day"
    )
    return sorted_days.mapInArrow(_compute_shift_starts, _DAY_SCHEMA)


def _compute_shift_starts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute shift starts per driver and day, carrying the current shift across consecutive days.

    After a gap, resume from the stored `carried` value.
    """
    expected_key, shift_start = None, None
    for batch in batches:
        carried, starts = [], []
        columns = (
            batch["licenseid"],
            batch["day"].cast(pa.int32()),
            batch["pickups"],
            batch["carried"],
        )
        for license_id, day, pickups, stored_start in zip(
            *(column.to_pylist() for column in columns)
        ):
            if (license_id, day) != expected_key:
                shift_start = stored_start
            expected_key = license_id, day + 1
            carried.append(shift_start)
            starts.append([pickups[0] if shift_start is None else shift_start])
            while (
                next_index := bisect_right(pickups, starts[-1][-1] + CYCLE_SECS)
            ) < len(pickups):
                starts[-1].append(pickups[next_index])
            shift_start = starts[-1][-1]
        shift_cols = [
            pa.array(carried, pa.int64()),
            pa.array(starts, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(
            [*batch.columns[:3], *shift_cols], [*batch.schema.names, "starts"]
        )


def driver_rest_alerts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on every pick-up during the eight-hour break that must follow a twelve-hour shift."""
    return RestAlerts(spark, folder).drain(stream_table(spark, data_dir, "taxi_rides"))
