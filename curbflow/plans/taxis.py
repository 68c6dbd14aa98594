"""Per-taxi timelines: driver history, busy and idle periods, and overlapping rides.

Unregistered meters share one medallion, a heavily skewed key with a large share of all rides. No
medallion is shuffled to a single task: ordered computations use `OrderedGroups`, and the rest are
pre-aggregated to at most one row per second of a day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from curbflow.functions.columns import floor_to_multiple, overlapping_slots
from curbflow.functions.geo import in_bbox, distance_metres
from curbflow.functions.times import DAY, MINUTE, utc_date
from curbflow.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    max_before,
    lag_value,
    count_before,
    sum_before,
)
from curbflow.operators.rides import (
    DROPOFF_POINT,
    PICKUP_POINT,
    RIDE_DEDUP_KEY,
    deduplicate_rides,
    timed,
)
from curbflow.operators.spells import merge_intervals
from curbflow.scratch import resolve_job_folder, materialize
from curbflow.sinks.tables import publish_table
from curbflow.sources.tables import read_rides


def build_driver_periods(rides: DataFrame) -> DataFrame:
    """Build each taxi's driver history as numbered periods, each valid until another driver's first pick-up."""
    timelines = OrderedGroups(
        rides,
        ["medallion"],
        ["pickup_s", "msg_offset"],
        prepare=_select_identified_pickups,
    )
    numbered = timelines.annotate(
        relieved=lag_value("licenseid"),
        ride_no=count_before(),
        all_rides=group_sum(lit(1)),
    )
    driver_changes = materialize(
        numbered.filter("NOT licenseid <=> relieved").drop("relieved")
    )
    periods = timelines.annotate(
        driver_changes,
        earlier=count_before(),
        next=lead_value(struct("pickup_s", "ride_no")),
    )
    return periods.select(
        "medallion",
        (col("earlier") + 1).alias("period_no"),
        "licenseid",
        timestamp_seconds("pickup_s").alias("valid_from"),
        timestamp_seconds("next.pickup_s").alias("valid_to"),
        (coalesce("next.ride_no", "all_rides") - col("ride_no")).alias("rides"),
    )


def _select_identified_pickups(rides: DataFrame) -> DataFrame:
    identified_rides = rides.filter("medallion IS NOT NULL AND licenseid IS NOT NULL")
    return timed(identified_rides, "pickup").select(
        "medallion", "pickup_s", "msg_offset", "licenseid"
    )


def compute_idle_gaps(rides: DataFrame) -> DataFrame:
    """Compute the `idle_secs` and `empty_metres` between each ride and the same taxi's previous ride.

    Resent rides are deduplicated in the same pass: the maximum (times, inverted offset) over preceding
    rows is the first copy of the previous ride, and a row with the same times is a duplicate.
    """
    order_cols = ["pickup_s", "dropoff_s", "msg_offset"]
    ride = struct(
        "pickup_s",
        "dropoff_s",
        bitwise_not("msg_offset").alias("inverted"),
        *DROPOFF_POINT,
    )
    prev_dropoff = "prior.dropofflon", "prior.dropofflat"
    metres = when(
        in_bbox(*prev_dropoff) & in_bbox(*PICKUP_POINT),
        distance_metres(*prev_dropoff, *PICKUP_POINT),
    )
    return (
        OrderedGroups(
            rides.filter("medallion IS NOT NULL"),
            ["medallion"],
            order_cols,
            prepare=timed,
        )
        .annotate(prior=max_before(ride))
        .filter("prior.pickup_s != pickup_s OR prior.dropoff_s != dropoff_s")
        .select(
            "msg_offset",
            "medallion",
            bitwise_not("prior.inverted").alias("previous_offset"),
            (col("pickup_s") - col("prior.dropoff_s")).alias("idle_secs"),
            metres.alias("empty_metres"),
        )
    )


def find_overlapping_rides(rides: DataFrame) -> DataFrame:
    """Find rides that overlap `other_rides` of the same medallion, with the total overlap in seconds.

    A sweep line over each medallion's timeline keeps running totals of started rides, active rides and
    ride seconds. Overlaps are derived from the totals at a ride's start and end, avoiding a self-join.
    """
    valid_rides = timed(rides).filter("medallion IS NOT NULL AND dropoff_s > pickup_s")
    events = materialize(
        deduplicate_rides(valid_rides, RIDE_DEDUP_KEY).drop("licenseid")
    ).selectExpr(
        "medallion",
        "msg_offset",
        "stack(2, pickup_s, 1, dropoff_s, -1) AS (at_s, step)",
    )
    at_s = col("at_s")
    step = col("step")
    started = col("begun")
    active = col("still_open")
    running_totals = OrderedGroups(
        events, ["medallion"], ["at_s", "step", "msg_offset"]
    ).annotate(
        begun=sum_before((step == 1).cast("int")),
        still_open=sum_before(step),
        signed_times=sum_before(step * at_s),
    )
    ended = started - active
    cumulative_ride_secs = active * at_s - col("signed_times")
    return (
        running_totals.groupBy("msg_offset", "medallion")
        .agg(
            (F.sum(when(step == -1, started).otherwise(-ended)) - 1).alias(
                "other_rides"
            ),
            F.sum(step * (at_s - cumulative_ride_secs)).alias("overlap_secs"),
        )
        .filter("other_rides > 0")
    )


def count_active_rides_per_minute(rides: DataFrame) -> DataFrame:
    """Count distinct active rides at each minute boundary, using a per-day running sum of starts and ends."""
    distinct_rides = (
        _filter_plausible_durations(rides).select(*RIDE_DEDUP_KEY).distinct()
    )
    minute_intervals = distinct_rides.select(
        floor_to_multiple(col("pickup_s") + (MINUTE - 1), MINUTE).alias("start"),
        floor_to_multiple(col("dropoff_s") + (MINUTE - 1), MINUTE).alias("end"),
    )
    day_window = Window.partitionBy("day_s").orderBy("at_s")
    return (
        _split_at_midnight(minute_intervals.filter("start < end"))
        .selectExpr("day_s", "stack(2, start, 1, end, -1) AS (at_s, step)")
        .groupBy("day_s", "at_s")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "rides": F.sum("step").over(day_window),
                "until_s": lead("at_s").over(day_window),
            }
        )
        .filter("rides > 0")
        .withColumn(
            "minute_s", explode(overlapping_slots("at_s", col("until_s") - 1, MINUTE))
        )
        .select(timestamp_seconds("minute_s").alias("minute_at"), "rides")
    )


def compute_daily_occupancy(rides: DataFrame) -> DataFrame:
    """Merge ride intervals per taxi and date, and return their total seconds, count and longest duration."""
    valid_rides = _filter_plausible_durations(rides).filter("medallion IS NOT NULL")
    intervals = valid_rides.selectExpr(
        "medallion", "pickup_s AS start", "dropoff_s AS end"
    )
    duration_secs = col("end") - col("start")
    return (
        merge_intervals(_split_at_midnight(intervals), ["medallion", "day_s"], gap=1)
        .groupBy("medallion", "day_s")
        .agg(
            utc_date("day_s").alias("ride_date"),
            F.sum(duration_secs).alias("occupied_secs"),
            count("*").alias("stretches"),
            F.max(duration_secs).alias("longest_secs"),
        )
        .drop("day_s")
    )


def _filter_plausible_durations(rides: DataFrame) -> DataFrame:
    return timed(rides).filter((col("dropoff_s") - col("pickup_s")).between(1, DAY))


def _split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split each interval from `start` to `end` into one row per day it overlaps, identified by `day_s`."""
    days = intervals.withColumn(
        "day_s", explode(overlapping_slots("start", col("end") - 1, DAY))
    )
    return days.withColumns(
        {"start": greatest("start", "day_s"), "end": least("end", col("day_s") + DAY)}
    )


def taxi_driver_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the `driver_history` table of each taxi's drivers and their validity periods."""
    return publish_table(
        build_driver_periods(read_rides(spark, data_dir)),
        f"{resolve_job_folder(spark, folder)}/driver_history",
    )


def taxi_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each taxi's idle time and empty distance between consecutive rides."""
    return compute_idle_gaps(read_rides(spark, data_dir))


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping rides with the same medallion, a sign of cloned IDs or faulty meters."""
    return find_overlapping_rides(read_rides(spark, data_dir))


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active rides at each minute boundary."""
    return count_active_rides_per_minute(read_rides(spark, data_dir))


def taxi_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each taxi's daily occupied time, counting overlapping time once."""
    return compute_daily_occupancy(read_rides(spark, data_dir))
