"""Duration and fare statistics for routes between grid cells, and traffic speeds. All medians are exact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, when

from curbflow.functions.columns import int_divide
from curbflow.functions.numbers import finite, is_finite
from curbflow.functions.times import HOUR, hour_of_week
from curbflow.operators.joins import salted_join
from curbflow.operators.quantiles import percentile, rank_histogram, rank_values
from curbflow.operators.rides import (
    ROUTE,
    filter_valid_meter_readings,
    locate_rides,
    timed,
)
from curbflow.scratch import materialize
from curbflow.sources.tables import read_rides

MIN_ROUTE_RIDES = 5
OVERCHARGE_FACTOR = 2.0


def build_origin_destination_table(rides: DataFrame) -> DataFrame:
    """Compute each route's ride count, share of rides from its origin, median duration and mean total."""
    # Rides without a valid duration go in the 0-second bucket and have zero weight in the median.
    histogram = materialize(
        locate_rides(rides)
        .withColumn("total", finite("total"))
        .groupBy(*ROUTE, greatest("trip_time_in_secs", lit(0)).alias("secs"))
        .agg(
            count("*").alias("rides"),
            F.sum("total").alias("sum_total"),
            count("total").alias("totals"),
        )
    )
    return (
        rank_histogram(
            histogram,
            ROUTE,
            "secs",
            weight=when(col("secs") > 0, col("rides")).otherwise(0),
        )
        .groupBy(*ROUTE)
        .agg(
            F.sum("rides").alias("rides"),
            percentile("secs", 50).alias("median_secs"),
            try_divide(F.sum("sum_total"), F.sum("totals")).alias("avg_total"),
        )
        .withColumn(
            "origin_share",
            col("rides") / F.sum("rides").over(Window.partitionBy("pickup_cell")),
        )
        .select(*ROUTE, "rides", "origin_share", "median_secs", "avg_total")
    )


def select_valid_fares(rides: DataFrame) -> DataFrame:
    """Return rides within the city that have a finite, positive fare, with their route columns."""
    return locate_rides(rides).filter(
        (col("fare_amount") > 0) & is_finite("fare_amount")
    )


def compute_median_fares(fares: DataFrame) -> DataFrame:
    """Compute `route_rides` and `median_fare` for each route with at least `MIN_ROUTE_RIDES` rides."""
    return (
        rank_values(fares, ROUTE, "fare_amount")
        .filter(col("group_weight") >= MIN_ROUTE_RIDES)
        .groupBy(*ROUTE)
        .agg(
            F.sum("count").alias("route_rides"),
            percentile("fare_amount", 50).alias("median_fare"),
        )
    )


def is_overcharged() -> Column:
    return col("fare_amount") > OVERCHARGE_FACTOR * col("median_fare")


def compare_fares_to_median(rides: DataFrame) -> DataFrame:
    """Join each fare to its route's median and flag outliers, for routes that have a median."""
    fares = select_valid_fares(rides).select("msg_offset", *ROUTE, "fare_amount")
    return salted_join(fares, compute_median_fares(fares), ROUTE).select(
        "msg_offset",
        *ROUTE,
        "route_rides",
        "fare_amount",
        "median_fare",
        is_overcharged().alias("is_outlier")
    )


def compute_weekly_speeds(rides: DataFrame) -> DataFrame:
    """Compute overall, 10th percentile and median speed from meter readings, per pick-up weekday and hour."""
    miles = col("trip_distance").cast("double")
    secs = col("trip_time_in_secs").cast("double")
    histogram = materialize(
        timed(filter_valid_meter_readings(rides), "pickup")
        .groupBy(
            hour_of_week("pickup_s").alias("hour"), (HOUR * miles / secs).alias("mph")
        )
        .agg(
            count("*").alias("rides"),
            F.sum(miles).alias("miles"),
            F.sum(secs).alias("secs"),
        )
    )
    return (
        rank_histogram(histogram, ["hour"], "mph", weight="rides")
        .groupBy(
            (int_divide("hour", 24) + 1).cast("int").alias("week_day"),
            (col("hour") % 24).alias("hour_of_day"),
        )
        .agg(
            F.sum("rides").alias("rides"),
            (HOUR * F.sum("miles") / F.sum("secs")).alias("overall_mph"),
            percentile("mph", 10).alias("p10_mph"),
            percentile("mph", 50).alias("median_mph"),
        )
    )


def route_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table between grid cells."""
    return build_origin_destination_table(read_rides(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely overcharging: fares above twice the median of their route."""
    return compare_fares_to_median(read_rides(spark, data_dir))


def speed_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile traffic speed by hour of the week."""
    return compute_weekly_speeds(read_rides(spark, data_dir))
