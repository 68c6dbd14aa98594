"""Approximate aggregations using sketches, whose size does not grow with the number of rides."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from curbflow.functions.columns import int_divide
from curbflow.functions.geo import BBOX_CELL_COUNT
from curbflow.functions.numbers import is_finite
from curbflow.functions.times import utc_date
from curbflow.operators.loads import IncrementalTable, filter_by_loads
from curbflow.operators.rides import locate_rides, timed
from curbflow.scratch import resolve_job_folder
from curbflow.sources.tables import read_rides

# 2**13 entries give a standard error of about 1.1% for both theta and HyperLogLog sketches.
SKETCH_BITS = 13

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With 10000 routes tracked, the count error is below 0.00025 of all rides. A frequency threshold
# of 0.00075 therefore finds every route above 0.001 and none below 0.0005.
TRACKED_ROUTES, HEAVY_SHARE = 10000, 0.00075

_MERGE_GROUPS = 256


def estimate_fleet_per_area(rides: DataFrame) -> DataFrame:
    """Count `rides` and estimate distinct `taxis` and `drivers` per drop-off cell.

    A theta sketch keeps the lowest ID hashes, so it is unaffected by duplicates and row order.
    """

    def approx_distinct(col_name: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(_hash_id(col_name), SKETCH_BITS))

    return (
        locate_rides(rides, "dropoff")
        .groupBy(col("dropoff_cell").alias("cell"))
        .agg(
            count("*").alias("rides"),
            approx_distinct("medallion").alias("taxis"),
            approx_distinct("licenseid").alias("drivers"),
        )
    )


def estimate_total_quantiles(
    rides: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count `rides` with a finite total and estimate percentiles of those totals per pick-up cell."""
    quantiles = percentile_approx(
        "total", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        locate_rides(rides, "pickup")
        .filter(is_finite("total"))
        .groupBy(col("pickup_cell").alias("cell"))
        .agg(
            count("*").alias("rides"),
            *(
                quantiles[i].alias(f"p{percent}_total")
                for i, percent in enumerate(percents)
            ),
        )
    )


def estimate_frequent_routes(rides: DataFrame) -> DataFrame:
    """Find heavy-hitter routes with at least 0.1% of `all_rides`, in one pass and fixed memory.

    The frequent-items sketches are merged in two stages so that no single task receives them all.
    """
    route = col("route")
    return (
        locate_rides(rides)
        .withColumn(
            "route",
            col("pickup_cell").cast("bigint") * BBOX_CELL_COUNT + col("dropoff_cell"),
        )
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(route, {TRACKED_ROUTES}) AS sketch"),
            count("*").alias("rides"),
        )
        .groupBy(lit("all").alias("scope"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_ROUTES}) AS sketch"),
            F.sum("rides").alias("all_rides"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / HEAVY_SHARE)})) AS (route, rides)",
            "all_rides",
        )
        .filter(col("rides") >= HEAVY_SHARE * col("all_rides"))
        .select(
            int_divide(route, BBOX_CELL_COUNT).cast("int").alias("pickup_cell"),
            (route % BBOX_CELL_COUNT).cast("int").alias("dropoff_cell"),
            "rides",
            "all_rides",
        )
    )


class DailyDriverSketches:
    """Persisted HyperLogLog sketches of active drivers, one per drop-off date. Queries do not rescan rides."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        path = f"{resolve_job_folder(spark, folder)}/daily_drivers"
        schema = "dropoff_date date, rides bigint, sketch binary"
        self.summaries = IncrementalTable(
            spark, path, schema, "dropoff_date", self._merge
        )

    @staticmethod
    def _merge(summaries: DataFrame) -> DataFrame:
        by_date = summaries.groupBy("dropoff_date")
        return by_date.agg(
            F.sum("rides").alias("rides"), hll_union_agg("sketch").alias("sketch")
        )

    def add(self, rides: DataFrame, loads: Sequence[date] | None = None) -> None:
        """Merge daily loads that are new or have new rows into the sketches, optionally restricted to `loads`."""
        pending = self.summaries.pending_loads(rides, loads)
        new_summaries = (
            timed(filter_by_loads(rides, pending), "dropoff")
            .filter("licenseid IS NOT NULL")
            .groupBy("load_date", utc_date("dropoff_s").alias("dropoff_date"))
            .agg(
                count("*").alias("rides"),
                hll_sketch_agg(_hash_id("licenseid"), SKETCH_BITS).alias("sketch"),
            )
        )
        self.summaries.apply(pending, new_summaries)

    def between(self, start_date: date, end_date: date) -> int:
        """Estimate the number of distinct drivers active from `start_date` to `end_date`, inclusive."""
        summaries = self.summaries.read().filter(
            col("dropoff_date").between(start_date, end_date)
        )
        return summaries.agg(
            hll_sketch_estimate(hll_union_agg("sketch", allowDifferentLgConfigK=True))
        ).first()[0]

    def rolling(self, window_days: int = 7) -> DataFrame:
        """For each date with rides, return the ride count and daily and trailing-window distinct driver estimates."""
        is_current_day = col("days_ago") == 0
        return (
            self.summaries.read()
            .withColumn("days_ago", explode(lit(list(range(window_days)))))
            .groupBy(date_add("dropoff_date", "days_ago").alias("dropoff_date"))
            .agg(
                F.max(when(is_current_day, col("rides"))).alias("rides"),
                F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                    "drivers"
                ),
                hll_sketch_estimate(hll_union_agg("sketch")).alias(
                    f"drivers_{window_days}d"
                ),
            )
            .filter("rides IS NOT NULL")
        )


def _hash_id(col_name: str) -> Column:
    """Hash an ID column, preserving nulls, because sketches would otherwise ignore empty strings."""
    return when(col(col_name).isNotNull(), xxhash64(col_name))


def approx_taxis_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct taxis and drivers serving each drop-off cell."""
    return estimate_fleet_per_area(read_rides(spark, data_dir))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the total paid in each pick-up cell."""
    return estimate_total_quantiles(read_rides(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for a large share of all rides, with approximate counts."""
    return estimate_frequent_routes(read_rides(spark, data_dir))


def approx_rolling_drivers(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: Sequence[date] | None = None,
) -> DataFrame:
    """Estimate daily and rolling seven-day active drivers from persisted daily sketches."""
    sketches = DailyDriverSketches(spark, folder)
    sketches.add(read_rides(spark, data_dir), loads)
    return sketches.rolling()
