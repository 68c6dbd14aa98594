"""Sessionization jobs for driver shifts and taxi inactivity alerts.

A `session_window` is final once the watermark passes it, but a late ride must still be able to merge two
shifts. These jobs therefore keep all sessions as their state, at most a few rows per key and day, partitioned
by end date. Each micro-batch is merged with the sessions close to it in time, and only changed sessions are written.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lead,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from curbflow.functions.numbers import finite
from curbflow.functions.times import DAY, utc_date
from curbflow.operators.ranges import Ranges
from curbflow.operators.rides import SHIFT_BREAK_SECS, timed
from curbflow.operators.spells import merge_intervals
from curbflow.scratch import cached
from curbflow.sinks.tables import KeyedTable
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import StreamJob

MICROS_PER_SECOND = 1_000_000
INACTIVITY_TIMEOUT_MICROS = DAY * MICROS_PER_SECOND


def _read_overlapping_intervals(
    table: KeyedTable,
    time_ranges: Ranges,
    units_per_second: int,
    matching: DataFrame | None = None,
) -> DataFrame:
    """Read stored sessions that overlap the ranges. Sessions only grow, so later versions still overlap."""
    min_epoch_day = min((low for low, _ in time_ranges.bounds), default=0) // (
        units_per_second * DAY
    )
    days = [
        day for day in table.days() if (day - date(1970, 1, 1)).days >= min_epoch_day
    ]
    return table.read(days, matching, time_ranges.overlap("start", "end"))


class DriverShifts(StreamJob):
    """Sessionizes each driver's rides into shifts separated by gaps of at least four hours."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "licenseid string, start bigint, end bigint, rides bigint, sum_total double, day date"
        self.shifts = self.keyed_table(
            "shifts", schema, ["licenseid", "start", "day"], by_day="day", sort_by="end"
        )

    def transform(self, rides: DataFrame) -> DataFrame:
        valid_rides = timed(rides).filter(
            "licenseid IS NOT NULL AND dropoff_s >= pickup_s"
        )
        return valid_rides.select(
            "licenseid",
            col("pickup_s").alias("start"),
            col("dropoff_s").alias("end"),
            lit(1).alias("rides"),
            finite("total").alias("sum_total"),
        )

    def write(self, batch: DataFrame, label: str) -> None:
        def sessionize(intervals: DataFrame) -> DataFrame:
            shifts = merge_intervals(
                intervals, ["licenseid"], SHIFT_BREAK_SECS, sums=["rides", "sum_total"]
            )
            return shifts.withColumn("day", utc_date("end"))

        if not self.shifts.days():
            self.shifts.append(sessionize(batch), label)
            return
        with cached(sessionize(batch)) as new_shifts:
            time_ranges = Ranges.covering(
                new_shifts, "start", "end", reach=SHIFT_BREAK_SECS
            )
            with cached(
                _read_overlapping_intervals(
                    self.shifts, time_ranges, 1, matching=new_shifts.select("licenseid")
                )
            ) as stored_shifts:
                self.shifts.exchange(
                    stored_shifts,
                    sessionize(new_shifts.unionByName(stored_shifts)),
                    label,
                )

    def result(self) -> DataFrame:
        return self.shifts.read().select(
            "licenseid",
            timestamp_seconds("start").alias("shift_start"),
            timestamp_seconds("end").alias("shift_end"),
            "rides",
            "sum_total",
        )


class InactivityAlerts(StreamJob):
    """Alerts when a taxi has sent no messages for more than 24 hours.

    Stream time is the latest arrival time across all messages, so an alert is raised without waiting for
    that taxi's next message. `resumed_at` is set once the taxi sends another message.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "medallion string, start bigint, end bigint, alerted boolean, day date"
        self.spells = self.keyed_table(
            "spells", schema, ["medallion", "start", "day"], by_day="day", sort_by="end"
        )

    def transform(self, rides: DataFrame) -> DataFrame:
        arrival_micros = unix_micros("arrived_at")
        return rides.select(
            "medallion", arrival_micros.alias("start"), arrival_micros.alias("end")
        )

    def write(self, batch: DataFrame, label: str) -> None:
        """Merge the batch into stored sessions, also rechecking those active in the last day as they may time out."""
        with cached(
            merge_intervals(batch, ["medallion"], INACTIVITY_TIMEOUT_MICROS + 1)
        ) as new_sessions:
            bounds = Ranges.covering(
                new_sessions,
                "start",
                "end",
                reach=INACTIVITY_TIMEOUT_MICROS,
                slot=INACTIVITY_TIMEOUT_MICROS,
            ).bounds
            if not bounds:
                return
            if (previous_time := self.spells.notes().get("clock")) is not None:
                bounds.append(
                    (
                        previous_time - INACTIVITY_TIMEOUT_MICROS,
                        previous_time + INACTIVITY_TIMEOUT_MICROS,
                    )
                )
            stream_time = max(high for _, high in bounds) - INACTIVITY_TIMEOUT_MICROS
            with cached(
                _read_overlapping_intervals(
                    self.spells, Ranges(bounds), MICROS_PER_SECOND
                )
            ) as stored_sessions:
                sessions = merge_intervals(
                    new_sessions.union(stored_sessions.select(*new_sessions.columns)),
                    ["medallion"],
                    INACTIVITY_TIMEOUT_MICROS + 1,
                )
                state_columns = {
                    "alerted": stream_time - col("end") > INACTIVITY_TIMEOUT_MICROS,
                    "day": utc_date(col("end") / MICROS_PER_SECOND),
                }
                self.spells.exchange(
                    stored_sessions,
                    sessions.withColumns(state_columns),
                    label,
                    clock=stream_time,
                )

    def result(self) -> DataFrame:
        next_start = lead("start").over(
            Window.partitionBy("medallion").orderBy("start")
        )
        alerts = (
            self.spells.read()
            .filter("medallion IS NOT NULL")
            .withColumn("resumed", next_start)
            .filter("alerted")
        )
        return alerts.select(
            "medallion",
            timestamp_micros("end").alias("last_seen"),
            timestamp_micros(col("end") + INACTIVITY_TIMEOUT_MICROS).alias("alert_at"),
            timestamp_micros("resumed").alias("resumed_at"),
        )


def driver_shifts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each driver's rides into shifts with start, end and revenue; a late ride can merge two shifts."""
    return DriverShifts(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )


def silent_taxi_alerts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert when a taxi has sent no messages for more than 24 hours, and record when it resumes."""
    return InactivityAlerts(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )
