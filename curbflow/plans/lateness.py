"""Metrics on late and out-of-order rides, used to choose a streaming watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

from curbflow.functions.columns import floor_to_multiple
from curbflow.functions.times import DAY, HOUR, MINUTE, WEEK
from curbflow.operators.ordered import OrderedGroups, max_before
from curbflow.operators.quantiles import percentile, rank_values
from curbflow.operators.rides import timed
from curbflow.sources.tables import read_rides

CANDIDATE_DELAYS = (
    0,
    5,
    30,
    MINUTE,
    5 * MINUTE,
    15 * MINUTE,
    HOUR,
    6 * HOUR,
    DAY,
    WEEK,
)


def with_lateness(rides: DataFrame) -> DataFrame:
    """Add `high_water_s`, the maximum drop-off time over earlier offsets, and the ride's lag as `seconds_behind`."""
    ordered_rides = OrderedGroups(
        rides, [], ["msg_offset"], prepare=lambda df: timed(df, "dropoff")
    )
    with_high_water = ordered_rides.annotate(high_water_s=max_before("dropoff_s"))
    return with_high_water.withColumn(
        "seconds_behind", col("high_water_s") - col("dropoff_s")
    )


def find_late_rides(rides: DataFrame) -> DataFrame:
    """Return rides whose drop-off time precedes that of a ride with an earlier offset."""
    late_rides = with_lateness(rides).filter("seconds_behind > 0")
    return late_rides.select(
        "msg_offset",
        timestamp_seconds("dropoff_s").alias("dropoff_at"),
        timestamp_seconds("high_water_s").alias("high_water"),
        "seconds_behind",
    )


def count_late_rides_by_delay(
    rides: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """For each watermark delay in seconds, count the rides that exceed it and could be dropped as late."""
    counts = with_lateness(rides).agg(
        count("*").alias("rides"),
        array(*(count_if(col("seconds_behind") > delay) for delay in delays)).alias(
            "late"
        ),
    )
    return (
        counts.filter("rides > 0")
        .select(
            explode(map_from_arrays(lit(list(delays)), "late")).alias(
                "delay_secs", "late_rides"
            ),
            "rides",
        )
        .select(
            "delay_secs",
            "late_rides",
            (col("late_rides") / col("rides")).alias("late_share"),
        )
    )


def compute_hourly_lag_percentiles(rides: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion lag (milliseconds from drop-off to arrival) per arrival hour."""
    lags = timed(rides, "dropoff").select(
        floor_to_multiple(unix_seconds("arrived_at"), HOUR).alias("hour_s"),
        (unix_millis("arrived_at") - 1000 * col("dropoff_s")).alias("lag_ms"),
    )
    return (
        rank_values(lags, ["hour_s"], "lag_ms")
        .groupBy(timestamp_seconds("hour_s").alias("hour_start"))
        .agg(
            F.sum("count").alias("rides"),
            percentile("lag_ms", 50).alias("p50_lag_ms"),
            percentile("lag_ms", 99).alias("p99_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.sum(when(col("lag_ms") > 1000 * MINUTE, col("count")).otherwise(0)).alias(
                "over_minute"
            ),
        )
    )


def out_of_order_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rides that arrive out of drop-off time order, with their lag behind the high-water mark."""
    return find_late_rides(read_rides(spark, data_dir))


def allowed_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rides a stream could drop as late, for watermark delays from zero to one week."""
    return count_late_rides_by_delay(read_rides(spark, data_dir))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly ingestion lag from drop-off to arrival in the topic."""
    return compute_hourly_lag_percentiles(read_rides(spark, data_dir))
