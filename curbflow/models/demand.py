"""Forecast next week's pickups per zone and hour.

Counts for a single zone and hour are too sparse to use directly. The forecast is the zone's level times the citywide
weekly seasonality, adjusted by the zone's own daily seasonality with shrinkage. All prior weeks contribute,
with exponentially decaying weights. After the initial aggregation, all steps run on hourly counts for 170 zones.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from curbflow.functions.columns import floor_to_multiple
from curbflow.functions.geo import zone_id
from curbflow.functions.times import DAY, HOUR, WEEK, datetime_to_millis, traffic_hour
from curbflow.models.training import TRAINING_CUTOFF, report, sum_over_partition
from curbflow.operators.rides import locate_rides, timed
from curbflow.scratch import resolve_job_folder, materialize
from curbflow.sinks.tables import publish_table
from curbflow.sources.tables import read_rides

# Prior strengths: the expected pickup count at which a deviation from the general pattern gets 50% weight.
# CITY_PRIOR applies per hour of the week citywide, ZONE_PRIOR per hour of the day within a zone.
CITY_PRIOR, ZONE_PRIOR = 20, 100

# A historical count above SPIKE_FACTOR * typical + SPIKE_SLACK is an outlier, e.g. a crowd or a burst of resends.
SPIKE_FACTOR, SPIKE_SLACK = 2, 10

# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.8

# The baselines are last week's counts (seasonal naive) and each zone's mean over the last MEAN_WEEKS weeks.
MEAN_WEEKS = 2
BASELINES = ("last_week", "zone_mean")

# Each hour of the day is pooled across weekdays, and separately across weekend days.
_ZONE_TRAFFIC_HOUR_KEYS = ["zone_id", "traffic_hour"]


def forecast_week(rides: DataFrame, week_start: datetime) -> DataFrame:
    """Return actual `pickups`, the `forecast` from prior rides and the baselines per known zone and hour of week."""
    grid = _build_week_grid(rides, datetime_to_millis(week_start) // 1000)
    grid = grid.withColumn(
        "zone_mean",
        sum_over_partition("recent", "zone_id") / (MEAN_WEEKS * WEEK // HOUR),
    )
    return _with_expected(_clip_spikes(grid)).select(
        "zone_id",
        timestamp_seconds("hour_s").alias("hour_start"),
        "pickups",
        (col("expected") / col("weeks")).alias("forecast"),
        *BASELINES,
    )


def _build_week_grid(rides: DataFrame, week_start_s: int) -> DataFrame:
    """Build one row per previously seen zone and hour of the forecast week, with actual and historical pickups.

    `past` is the weighted sum of historical counts, `exposure` the total weight, and `peak` the largest historical
    count with its weight.
    """
    secs_since_start = col("pickup_s") - week_start_s
    weeks_ago = col("weeks_ago")
    weekday = floor_to_multiple("into_week_s", DAY)
    counts = materialize(
        timed(locate_rides(rides, "pickup"), "pickup")
        .filter(secs_since_start < WEEK)
        .groupBy(
            zone_id("pickup_cell").alias("zone_id"),
            floor_to_multiple(pmod(secs_since_start, lit(WEEK)), HOUR).alias(
                "into_week_s"
            ),
            (-floor(secs_since_start / WEEK)).alias("weeks_ago"),
        )
        .count()
        .withColumn("weekday", weekday)
    )
    day_weights = _compute_day_weights(counts.filter(weeks_ago > 0))
    exposure = (
        day_weights.filter("is_recorded AND weight > 0")
        .groupBy("weekday")
        .agg(F.sum("weight").alias("exposure"))
    )
    hour_offsets = explode(sequence(lit(0), lit(WEEK - 1), lit(HOUR)))
    zone_hour_spine = (
        counts.filter(weeks_ago > 0)
        .select("zone_id")
        .distinct()
        .withColumn("into_week_s", hour_offsets)
    )
    periods = {
        "pickups": weeks_ago == 0,
        "last_week": weeks_ago == 1,
        "recent": weeks_ago.between(1, MEAN_WEEKS),
    }
    return (
        counts.join(day_weights, ["weeks_ago", "weekday"], "left")
        .unionByName(zone_hour_spine, allowMissingColumns=True)
        .groupBy(
            "zone_id",
            (col("into_week_s") + week_start_s).alias("hour_s"),
            weekday.alias("weekday"),
        )
        .agg(
            bool_or(weeks_ago.isNull()).alias("is_known"),
            zeroifnull(F.sum(col("count") * col("weight"))).alias("past"),
            F.max(when(weeks_ago > 0, struct("count", "weight"))).alias("peak"),
            *(
                F.sum(when(in_period, col("count")).otherwise(0)).alias(name)
                for name, in_period in periods.items()
            ),
        )
        .filter("is_known")
        .join(exposure, "weekday", "left")
        .withColumn("traffic_hour", traffic_hour("hour_s"))
    )


def _compute_day_weights(counts: DataFrame) -> DataFrame:
    """Compute the decay `weight` of each historical day with rides. The latest week with a recorded day has weight 1.

    `is_recorded` is false for days with under a quarter of the maximum daily hour coverage, since their rides are
    isolated records or have bad timestamps. The windows contain only one row per day.
    """
    global_window = Window.partitionBy(lit(0))
    latest_week = F.min(when(col("is_recorded"), col("weeks_ago"))).over(global_window)
    return (
        counts.groupBy("weeks_ago", "weekday")
        .agg(count_distinct("into_week_s").alias("hours"))
        .withColumn(
            "is_recorded", 4 * col("hours") >= F.max("hours").over(global_window)
        )
        .withColumn(
            "weight",
            F.pow(WEEKLY_DECAY, greatest(col("weeks_ago") - latest_week, lit(0))),
        )
    )


def _clip_spikes(grid: DataFrame) -> DataFrame:
    """Cap the contribution of `peak` at an outlier threshold based on the same hour in other weeks and days.

    `past` is then rescaled to the same number of `weeks` for all hours.
    """
    peak = zeroifnull("peak.count")
    weight = zeroifnull("peak.weight")
    exposure = coalesce("exposure", "weeks")
    non_peak_sum = greatest(col("past") - peak * weight, lit(0))
    same_hour_median = median(col("past") / exposure).over(
        Window.partitionBy(*_ZONE_TRAFFIC_HOUR_KEYS)
    )
    threshold = (
        SPIKE_FACTOR
        * greatest(try_divide(non_peak_sum, exposure - weight), same_hour_median)
        + SPIKE_SLACK
    )
    return grid.withColumn(
        "weeks", F.max("exposure").over(Window.partitionBy("zone_id"))
    ).withColumn(
        "past",
        (non_peak_sum + least(peak, threshold) * weight) * col("weeks") / exposure,
    )


def _with_expected(grid: DataFrame) -> DataFrame:
    """Add `expected`, the smoothed estimate of `past`."""
    city_mean = col("city_usual")
    base_estimate = try_divide(
        col("zone_past") * col("rhythm"), sum_over_partition("rhythm", "zone_id")
    )
    zone_factor = (
        sum_over_partition("past", *_ZONE_TRAFFIC_HOUR_KEYS) + ZONE_PRIOR
    ) / (sum_over_partition("general", *_ZONE_TRAFFIC_HOUR_KEYS) + ZONE_PRIOR)
    return (
        grid.withColumn("city_past", sum_over_partition("past", "hour_s"))
        .withColumn("zone_past", sum_over_partition("past", "zone_id"))
        .withColumn(
            "city_usual",
            avg("city_past").over(Window.partitionBy(*_ZONE_TRAFFIC_HOUR_KEYS)),
        )
        .withColumn(
            "rhythm",
            city_mean * (col("city_past") + CITY_PRIOR) / (city_mean + CITY_PRIOR),
        )
        .withColumn("general", zeroifnull(base_estimate))
        .withColumn("expected", col("general") * zone_factor)
    )


def forecast_area_demand(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week starting at `trained_until`.

    The report compares the MSE of the published `forecast` with the last-week and zone-mean baselines.
    """
    folder = resolve_job_folder(spark, folder)
    forecast = publish_table(
        forecast_week(read_rides(spark, data_dir), trained_until), f"{folder}/forecast"
    )
    metrics = [
        avg((col("pickups") - col(name)) ** 2).alias(f"{name}_mse")
        for name in ("forecast", *BASELINES)
    ]
    report(forecast.agg(*metrics), folder)
    return forecast.drop(*BASELINES)
