"""Aggregate tables and samples for the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from curbflow.functions.columns import floor_to_multiple
from curbflow.functions.geo import cell_centre, in_bbox
from curbflow.functions.numbers import finite
from curbflow.functions.text import normalize_payment_type
from curbflow.functions.times import HOUR, is_valid_time, utc_date
from curbflow.operators.rides import DROPOFF_POINT
from curbflow.scratch import resolve_job_folder
from curbflow.sinks.tables import publish_table
from curbflow.sources.json_messages import decode_enriched
from curbflow.sources.tables import read_rides, read_table

DASHBOARD_ROWS = 5000


def aggregate_hourly_areas(enriched_messages: DataFrame) -> DataFrame:
    """Count `records` and `taxis` per hour and area, and add the area's centre. Redeliveries are deduplicated."""
    hour_start = timestamp_seconds(floor_to_multiple(unix_seconds("stamped_at"), HOUR))
    return (
        decode_enriched(enriched_messages)
        .filter("area IS NOT NULL AND stamped_at IS NOT NULL")
        .select("msg_offset", hour_start.alias("hour_start"), "area", "medallion")
        .distinct()
        .groupBy("hour_start", "area")
        .agg(count("*").alias("records"), count_distinct("medallion").alias("taxis"))
        .withColumns(cell_centre("area"))
    )


def build_revenue_cube(rides: DataFrame) -> DataFrame:
    """Build a cube of rides, taxis, revenue and tips by date, payment type and region; `ALL` marks subtotals.

    Rides are pre-aggregated per taxi so that the cube expands the aggregates rather than every ride.
    """
    dimensions = {
        "ride_date": when(
            is_valid_time("dropofftime"), substring("dropofftime", 1, 10)
        ).otherwise("UNKNOWN"),
        "payment": normalize_payment_type("payment_type"),
        "dropoff_region": when(in_bbox(*DROPOFF_POINT), "CITY").otherwise("OUTSIDE"),
    }
    return (
        rides.withColumns(dimensions)
        .groupBy(*dimensions, "medallion")
        .agg(
            count("*").alias("rides"),
            F.sum(finite("total")).alias("sum_total"),
            F.sum(finite("tip_amount")).alias("sum_tips"),
        )
        .cube(*dimensions)
        .agg(
            F.sum("rides").alias("rides"),
            count_distinct("medallion").alias("taxis"),
            F.sum("sum_total").alias("sum_total"),
            F.sum("sum_tips").alias("sum_tips"),
        )
        .fillna("ALL", list(dimensions))
    )


def sample_deterministically(rides: DataFrame, sample_size: int) -> DataFrame:
    """Uniformly sample `sample_size` rows, or all if there are fewer; each represents `weight` input rows.

    The rows with the lowest offset hashes are selected, so the sample is independent of row order and file
    layout. Pre-filtering to about twice the sample size stops every task from returning a full sample.
    """
    total_rows = max(rides.count(), 1)
    threshold = min(2**64 * (2 * sample_size + 200) // total_rows - 2**63, 2**63 - 1)
    offset_hash = xxhash64("msg_offset")
    sample = (
        rides.filter(offset_hash <= threshold)
        .orderBy(offset_hash, "msg_offset")
        .limit(sample_size)
    )
    return sample.withColumn("weight", lit(total_rows / min(sample_size, total_rows)))


def enriched_hourly_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate the enriched topic by hour and area into the `hourly_areas` table, partitioned by day."""
    rollup = aggregate_hourly_areas(read_table(spark, data_dir, "enriched_messages"))
    with_day = rollup.withColumn("day", utc_date(unix_seconds("hour_start")))
    return publish_table(
        with_day, f"{resolve_job_folder(spark, folder)}/hourly_areas", by_day="day"
    ).drop("day")


def revenue_dashboard_cube(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the `revenue_cube` table of revenue and tips by date, payment type and region."""
    return publish_table(
        build_revenue_cube(read_rides(spark, data_dir)),
        f"{resolve_job_folder(spark, folder)}/revenue_cube",
    )


def dashboard_ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of rides, capped at the dashboard row limit."""
    rides = read_rides(spark, data_dir).select(
        "msg_offset", "medallion", "dropofftime", *DROPOFF_POINT, "total"
    )
    return sample_deterministically(rides, DASHBOARD_ROWS)
