"""Event-time windows closed by Spark's built-in watermark.

This is a cheap way to aggregate with bounded state when evaluating lateness once per micro-batch is
acceptable. `in_order.ClosedWindows` evaluates lateness per ride instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, window

from curbflow.functions.numbers import finite
from curbflow.operators.rides import timed
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import AppendJob


def with_event_time(rides: DataFrame, allowed_delay: str) -> DataFrame:
    """Keep rides with a valid drop-off time and add it as the watermarked `event_time` column.

    Rides whose drop-off time is after their arrival time are dropped and counted in the `ended_after_arrival`
    metric. Otherwise, one meter with a fast clock would advance the watermark and close windows for all others.
    """
    ended_after_arrival = col("event_time") > col("arrived_at")
    return (
        timed(rides, "dropoff")
        .withColumn("event_time", timestamp_seconds("dropoff_s"))
        .observe(
            "event_times", count_if(ended_after_arrival).alias("ended_after_arrival")
        )
        .filter(~ended_after_arrival)
        .withWatermark("event_time", allowed_delay)
    )


class WatermarkedJob(AppendJob):
    """Base class for jobs whose windows accept late rides until event time is `allowed_delay` past the window end."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        allowed_delay: str = "0 seconds",
    ):
        super().__init__(spark, folder)
        self.allowed_delay = allowed_delay


class WatermarkedWindows(WatermarkedJob):
    """Appends the ride count and revenue for each five-second tumbling window of drop-off time."""

    schema = (
        "window_start timestamp, window_end timestamp, rides bigint, sum_total double"
    )

    def transform(self, rides: DataFrame) -> DataFrame:
        return (
            with_event_time(rides, self.allowed_delay)
            .groupBy(window("event_time", "5 seconds"))
            .agg(count("*").alias("rides"), F.sum(finite("total")).alias("sum_total"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "rides",
                "sum_total",
            )
        )


def watermarked_dropoff_windows(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    allowed_delay: str = "0 seconds",
) -> DataFrame:
    """Aggregate rides into five-second drop-off windows with a watermark delay of `allowed_delay`."""
    return WatermarkedWindows(spark, folder, allowed_delay).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )
