"""Track traffic speed per drop-off zone and detect slowdowns.

Spark does not support arbitrary stateful processing after an aggregation in the same query, so two queries
are chained through a table. The first aggregates rides per zone and 15-minute window. The second maintains
a moving average per zone, and receives one row per window regardless of the zone's ride volume.
"""

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds, window
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from curbflow.functions.geo import zone_id
from curbflow.functions.times import HOUR
from curbflow.operators.rides import filter_valid_meter_readings, locate_rides
from curbflow.scratch import resolve_job_folder
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import AppendJob
from curbflow.streaming.watermarked import WatermarkedJob, with_event_time

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Half-life of the exponentially weighted moving average of a zone's speed.
HALF_LIFE_SECS = HOUR

# A window is a slowdown if it has at least this many rides and its speed is below this fraction of the moving average.
SLOWDOWN_RIDES, SLOWDOWN_FACTOR = 3, 0.7


class ZoneQuarterHourTotals(WatermarkedJob):
    """Appends the ride count and total metered miles and hours per drop-off zone and 15-minute window."""

    schema = "zone_id int, end_s bigint, rides bigint, miles double, hours double"

    def transform(self, rides: DataFrame) -> DataFrame:
        return (
            with_event_time(
                filter_valid_meter_readings(locate_rides(rides, "dropoff")),
                self.allowed_delay,
            )
            .groupBy(
                zone_id("dropoff_cell").alias("zone_id"),
                window("event_time", "15 minutes"),
            )
            .agg(
                count("*").alias("rides"),
                F.sum("trip_distance").alias("miles"),
                F.sum(col("trip_time_in_secs") / HOUR).alias("hours"),
            )
            .withColumn("end_s", unix_seconds("window.end"))
        )


class TrafficTrends(AppendJob):
    """Appends each window's speed along with the zone's exponentially weighted average speed before that window."""

    schema = "zone_id int, window_end timestamp, rides bigint, mph double, recent_mph double, is_slowdown boolean"

    def transform(self, window_totals: DataFrame) -> DataFrame:
        trends = window_totals.groupBy("zone_id").applyInPandasWithState(
            _update_zone_state,
            outputStructType=f"{ZoneQuarterHourTotals.schema}, recent_mph double",
            stateStructType="end_s bigint, mph double, hours double",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        mph = col("miles") / col("hours")
        is_slowdown = (col("rides") >= SLOWDOWN_RIDES) & (
            mph < SLOWDOWN_FACTOR * col("recent_mph")
        )
        return trends.withColumns(
            {
                "window_end": timestamp_seconds("end_s"),
                "mph": mph,
                "is_slowdown": is_slowdown.eqNullSafe(True),
            }
        )


def _update_zone_state(
    zone: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a zone's moving average speed and emit each window with the average that preceded it.

    The state holds the last window's end, the average speed, and its weight in decayed driving hours.
    """
    window_totals = pd.concat(chunks).sort_values("end_s")
    last_end_s, avg_mph, weight = state.getOption or (
        window_totals.end_s.iloc[0],
        0.0,
        0.0,
    )
    prior_averages = []
    for end_s, miles, hours in zip(
        window_totals.end_s, window_totals.miles, window_totals.hours
    ):
        prior_averages.append(avg_mph if weight else math.nan)
        weight *= 0.5 ** ((end_s - last_end_s) / HALF_LIFE_SECS)
        last_end_s = end_s
        avg_mph = (avg_mph * weight + miles) / (weight + hours)
        weight = weight + hours
    state.update((last_end_s, avg_mph, weight))
    yield window_totals.assign(recent_mph=prior_averages)


def traffic_slowdowns_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    allowed_delay: str = "5 minutes",
) -> DataFrame:
    """Track traffic speed per drop-off zone and flag the 15-minute windows in which it drops sharply."""
    folder = resolve_job_folder(spark, folder)
    totals_job = ZoneQuarterHourTotals(spark, f"{folder}/quarters", allowed_delay)
    totals_job.drain(stream_table(spark, data_dir, "taxi_rides"))
    return TrafficTrends(spark, f"{folder}/trends").drain(totals_job.rows.stream())
