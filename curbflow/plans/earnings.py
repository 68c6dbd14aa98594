"""Driver earnings: wait time until the next fare by zone, and hourly earnings per driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from curbflow.functions.geo import city_cell_id, zone_id
from curbflow.functions.numbers import finite
from curbflow.functions.times import DAY, HOUR, hour_of_day
from curbflow.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    count_before,
)
from curbflow.operators.rides import (
    DROPOFF_POINT,
    RIDE_DEDUP_KEY,
    SHIFT_BREAK_SECS,
    timed,
    with_canonical_ids,
)
from curbflow.operators.spells import merge_intervals
from curbflow.scratch import materialize
from curbflow.sources.tables import read_rides

# After this long without a fare, a driver is assumed to have stopped looking.
MAX_WAIT_SECS = HOUR

# Longer rides have a bad pick-up or drop-off timestamp and would inflate the driver's hours.
MAX_RIDE_SECS = DAY


def get_latest_driver_rides(rides: DataFrame) -> DataFrame:
    """Deduplicate rides with a known driver and valid times, keeping the latest version's `total` and `cell`."""
    return (
        with_canonical_ids(timed(rides.filter("licenseid != ''")))
        .groupBy(*RIDE_DEDUP_KEY)
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            max_by(finite("total"), "msg_offset").alias("total"),
            max_by(city_cell_id(*DROPOFF_POINT), "msg_offset").alias("cell"),
        )
        .drop("medallion")
    )


def compute_next_fare_stats(
    rides: DataFrame, longest_wait_secs: int = MAX_WAIT_SECS
) -> DataFrame:
    """Compute drop-offs, rehires within the wait limit, median wait and mean next total per drop-off zone and hour of day.

    Waits are whole seconds, so the exact median buffers at most one count per group and second up to the limit.
    """
    timelines = OrderedGroups(
        materialize(get_latest_driver_rides(rides)),
        ["licenseid"],
        ["pickup_s", "msg_offset"],
    )
    wait_secs = col("next.pickup_s") - col("dropoff_s")
    is_hired = wait_secs.between(0, longest_wait_secs)
    return (
        timelines.annotate(next=lead_value(struct("pickup_s", "total")))
        .filter("cell IS NOT NULL")
        .withColumn("wait_secs", when(is_hired, wait_secs))
        .groupBy(
            zone_id("cell").alias("zone_id"),
            hour_of_day("dropoff_s").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("dropoffs"),
            count("wait_secs").alias("hired"),
            expr(
                "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY wait_secs))"
            ).alias("median_wait_secs"),
            avg(when(is_hired, col("next.total"))).alias("avg_next_total"),
        )
    )


def compute_hourly_earnings(
    rides: DataFrame, longest_ride_secs: int = MAX_RIDE_SECS
) -> DataFrame:
    """Compute each driver's shifts, shift hours, earnings `per_hour`, and rank (`place`) and decile by that rate.

    All finite totals are summed as whole cents so that ranks do not depend on summation order. Ties go to the
    driver whose latest ride has the lower offset. Rides with a non-positive duration, or longer than
    `longest_ride_secs`, are excluded and counted in `rides_left_out`; drivers with no other rides get a null rank.
    """
    driver_rides = materialize(get_latest_driver_rides(rides))
    has_valid_duration = (col("dropoff_s") - col("pickup_s")).between(
        1, longest_ride_secs
    )
    excluded_counts = driver_rides.groupBy("licenseid").agg(
        count_if(~has_valid_duration).alias("rides_left_out")
    )
    intervals = driver_rides.filter(has_valid_duration).select(
        "licenseid",
        "msg_offset",
        col("pickup_s").alias("start"),
        col("dropoff_s").alias("end"),
        zeroifnull(F.round(100 * col("total"))).alias("cents"),
    )
    driver_stats = materialize(
        merge_intervals(
            intervals,
            ["licenseid"],
            SHIFT_BREAK_SECS,
            sums=["cents"],
            maxima=["msg_offset"],
        )
        .groupBy("licenseid")
        .agg(
            count("*").alias("shifts"),
            (F.sum(col("end") - col("start")) / HOUR).alias("hours"),
            (-F.sum("cents") * (HOUR // 100) / F.sum(col("end") - col("start"))).alias(
                "negated_rate"
            ),
            F.max("msg_offset").alias("msg_offset"),
        )
    )
    ordered_drivers = OrderedGroups(driver_stats, [], ["negated_rate", "msg_offset"])
    rankings = ordered_drivers.annotate(
        ahead=count_before(), drivers=group_sum(lit(1))
    ).select(
        "licenseid",
        "shifts",
        "hours",
        (0 - col("negated_rate")).alias("per_hour"),
        (col("ahead") + 1).alias("place"),
        expr("int(10 * ahead div drivers) + 1").alias("decile"),
    )
    return rankings.join(excluded_counts, "licenseid", "right")


def wait_for_next_fare(
    spark: SparkSession, data_dir: str, longest_wait_secs: int = MAX_WAIT_SECS
) -> DataFrame:
    """Report how long drivers wait for their next fare, by drop-off zone and hour of day.

    A driver counts as rehired if the next pick-up is within `longest_wait_secs` (default: one hour).
    """
    return compute_next_fare_stats(read_rides(spark, data_dir), longest_wait_secs)


def rank_driver_takings(
    spark: SparkSession, data_dir: str, longest_ride_secs: int = MAX_RIDE_SECS
) -> DataFrame:
    """Rank all drivers by earnings per shift hour.

    Rides with a non-positive duration or longer than `longest_ride_secs` (default: one day) are excluded and counted.
    """
    return compute_hourly_earnings(read_rides(spark, data_dir), longest_ride_secs)
