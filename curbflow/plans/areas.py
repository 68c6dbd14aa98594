"""Maps and rankings of grid cells.

Each report first counts rides per cell, or per cell and hour. Later stages use only those aggregates,
whose size is bounded by the grid and the time range regardless of ride volume.
"""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from curbflow.functions.columns import floor_to_multiple
from curbflow.functions.geo import (
    GRID_CELL_COUNT,
    cell_centre,
    cell_id,
    neighbourhood_cells,
    neighbourhood_size,
    in_bbox,
)
from curbflow.functions.times import DAY, HOUR, hour_of_day
from curbflow.operators.rides import extract_city_events, locate_rides, ride_ends, timed
from curbflow.operators.top import top_n_per_group
from curbflow.scratch import truncate_lineage
from curbflow.sources.tables import read_rides

# Critical z-score for a one-tailed significance level of 0.005.
HOT_SPOT_Z = 2.58

_SLOTS = GRID_CELL_COUNT * 24


def build_heat_map(rides: DataFrame) -> DataFrame:
    """Count pick-ups and drop-offs for every grid cell, plus the drop-offs in its 3x3 neighbourhood."""
    endpoints = ride_ends(rides).filter(in_bbox("lon", "lat"))
    counts = _count_pickups_and_dropoffs(
        endpoints.groupBy(cell_id("lon", "lat").alias("source"))
    ).filter(col("source") < GRID_CELL_COUNT)
    all_cells = rides.sparkSession.range(GRID_CELL_COUNT).select(
        col("id").cast("int").alias("cell")
    )
    is_same_cell = col("source") == col("cell")
    return (
        counts.withColumn("cell", explode(neighbourhood_cells("source")))
        .unionByName(all_cells, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            F.sum(when(is_same_cell, col("pickups")).otherwise(0)).alias("pickups"),
            F.sum(when(is_same_cell, col("dropoffs")).otherwise(0)).alias("dropoffs"),
            zeroifnull(F.sum("dropoffs")).alias("dropoffs_nearby"),
        )
        .withColumns(cell_centre("cell"))
        .select(
            "cell", "centre_lon", "centre_lat", "pickups", "dropoffs", "dropoffs_nearby"
        )
    )


def rank_busiest_areas(rides: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each hour's top cells by drop-offs, with their share of the hourly total and previous-hour count."""
    previous_hour_window = (
        Window.partitionBy("cell").orderBy("hour_s").rangeBetween(-HOUR, -HOUR)
    )
    counts = (
        timed(locate_rides(rides, "dropoff"), "dropoff")
        .groupBy(
            floor_to_multiple("dropoff_s", HOUR).alias("hour_s"),
            col("dropoff_cell").alias("cell"),
        )
        .agg(F.count("*").alias("rides"))
        .withColumn(
            "previous_rides", zeroifnull(F.sum("rides").over(previous_hour_window))
        )
        .withColumn(
            "share", col("rides") / F.sum("rides").over(Window.partitionBy("hour_s"))
        )
    )
    return top_n_per_group(counts, ["hour_s"], [desc("rides"), "cell"], top_n).select(
        timestamp_seconds("hour_s").alias("hour_start"),
        "place",
        "cell",
        "rides",
        "share",
        "previous_rides",
    )


def compute_net_flow(rides: DataFrame) -> DataFrame:
    """Compute drop-offs minus pick-ups per cell and hour as `net`, and its daily running total as `day_balance`."""
    daily_window = Window.partitionBy("cell", floor_to_multiple("hour_s", DAY)).orderBy(
        "hour_s"
    )
    return (
        _count_pickups_and_dropoffs(
            extract_city_events(rides).groupBy(
                "cell", floor_to_multiple("at_s", HOUR).alias("hour_s")
            )
        )
        .withColumn("net", col("dropoffs") - col("pickups"))
        .withColumn("day_balance", F.sum("net").over(daily_window))
        .select(
            "cell",
            timestamp_seconds("hour_s").alias("hour_start"),
            "pickups",
            "dropoffs",
            "net",
            "day_balance",
        )
    )


def _count_pickups_and_dropoffs(endpoints: GroupedData) -> DataFrame:
    is_pickup = col("ride_end") == "pickup"
    return endpoints.agg(
        count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
    )


def detect_hot_spots(rides: DataFrame, z_threshold: float = HOT_SPOT_Z) -> DataFrame:
    """Return the (cell, hour of day) slots whose Getis-Ord Gi* statistic for drop-offs exceeds `z_threshold`.

    A slot's neighbourhood covers the adjacent cells and hours. Only slots near a drop-off can score above
    zero, so empty slots contribute only through the mean and standard deviation.
    """
    counts = truncate_lineage(
        timed(locate_rides(rides, "dropoff"), "dropoff")
        .filter(col("dropoff_cell") < GRID_CELL_COUNT)
        .groupBy("dropoff_cell", hour_of_day("dropoff_s").alias("hour"))
        .count()
    )
    count = col("count")
    hour = col("hour")
    weight_sum = col("width")
    sums = counts.agg(F.sum(count), F.sum(count.cast("decimal(18)") * count)).first()
    total, sum_of_squares = (int(value or 0) for value in sums)
    mean = total / _SLOTS
    stddev = math.sqrt(sum_of_squares * _SLOTS - total**2) / _SLOTS

    is_same_slot = (col("cell") == col("dropoff_cell")) & (col("hour_of_day") == hour)
    standard_error = stddev * sqrt(
        (_SLOTS * weight_sum - weight_sum * weight_sum) / (_SLOTS - 1)
    )
    return (
        counts.withColumn("cell", explode(neighbourhood_cells("dropoff_cell")))
        .withColumn(
            "hour_of_day", explode(array((hour + 23) % 24, hour, (hour + 1) % 24))
        )
        .groupBy("cell", "hour_of_day")
        .agg(
            F.sum(when(is_same_slot, count).otherwise(0)).alias("dropoffs"),
            F.sum(count).alias("nearby"),
        )
        .withColumn("width", 3 * neighbourhood_size("cell"))
        .withColumn(
            "z_score", try_divide(col("nearby") - mean * weight_sum, standard_error)
        )
        .filter(col("z_score") > z_threshold)
        .drop("width")
    )


def grid_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of pick-ups and drop-offs over the whole grid."""
    return build_heat_map(read_rides(spark, data_dir))


def top_areas_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest drop-off cells of every hour."""
    return rank_busiest_areas(read_rides(spark, data_dir))


def area_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's surplus or deficit of taxis over the course of each day."""
    return compute_net_flow(read_rides(spark, data_dir))


def space_time_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistically significant drop-off hot spots by cell and hour of day."""
    return detect_hot_spots(read_rides(spark, data_dir))
