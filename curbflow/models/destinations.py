"""Predict a ride's destination zone from its pickup zone and time.

The model is a table of hierarchically smoothed counts. Each origin and day part is shrunk towards the origin's
all-day distribution, which is shrunk towards the citywide distribution, so unseen origins still get predictions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from curbflow.functions.columns import int_divide
from curbflow.functions.geo import BBOX_ZONE_COUNT, zone_id
from curbflow.functions.times import hour_of_day
from curbflow.models.training import TRAINING_CUTOFF, split_by_time, sum_over_partition
from curbflow.operators.rides import locate_rides, timed
from curbflow.operators.top import top_n_per_group
from curbflow.scratch import resolve_job_folder
from curbflow.sinks.tables import publish_table
from curbflow.sources.tables import read_rides

PREDICTION_COLUMNS = ["guess_1", "guess_2", "guess_3"]
DAY_PARTS = 4

# Prior strengths, as pseudo-counts of rides. ORIGIN_PRIOR weights the citywide distribution for an origin,
# and DAY_PART_PRIOR weights the origin's all-day distribution for a day part.
ORIGIN_PRIOR, DAY_PART_PRIOR = 10, 100

_ORIGIN_KEYS = ["origin", "day_part"]


def assign_ride_zones(rides: DataFrame) -> DataFrame:
    """Return the rides within the city, with their `origin` zone, `day_part` and destination `zone`."""
    return timed(locate_rides(rides), "pickup").select(
        "msg_offset",
        "pickup_s",
        zone_id("pickup_cell").alias("origin"),
        int_divide(hour_of_day("pickup_s"), 24 // DAY_PARTS)
        .cast("int")
        .alias("day_part"),
        zone_id("dropoff_cell").alias("zone"),
    )


def train(rides: DataFrame) -> DataFrame:
    """Return the most likely destination zones for every origin and day part, including unseen ones (680 rows)."""
    all_combinations = rides.sparkSession.range(
        BBOX_ZONE_COUNT * DAY_PARTS * BBOX_ZONE_COUNT
    ).select(
        int_divide("id", DAY_PARTS * BBOX_ZONE_COUNT).cast("int").alias("origin"),
        (int_divide("id", BBOX_ZONE_COUNT) % DAY_PARTS).cast("int").alias("day_part"),
        (col("id") % BBOX_ZONE_COUNT).cast("int").alias("zone"),
    )
    smoothed_route_count = sum_over_partition(
        "rides", "origin", "zone"
    ) + ORIGIN_PRIOR * col("city_share")
    route_stats = (
        rides.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(*_ORIGIN_KEYS, "zone")
        .agg(count("pickup_s").alias("rides"))
        .withColumn("to_zone", sum_over_partition("rides", "zone"))
        .withColumn("from_origin", sum_over_partition("rides", "origin"))
        .withColumn(
            "city_share",
            col("to_zone") / (1 + sum_over_partition("to_zone", *_ORIGIN_KEYS)),
        )
        .withColumn(
            "origin_share", smoothed_route_count / (col("from_origin") + ORIGIN_PRIOR)
        )
    )
    # Only the ranking within each origin and day part matters, so the final estimate is left unnormalized.
    likelihood = col("rides") + DAY_PART_PRIOR * col("origin_share")
    top_zones = top_n_per_group(
        route_stats, _ORIGIN_KEYS, [likelihood.desc(), "zone"], len(PREDICTION_COLUMNS)
    )
    return top_zones.groupBy(*_ORIGIN_KEYS).agg(
        *(
            F.max(when(col("place") == rank, col("zone"))).alias(name)
            for rank, name in enumerate(PREDICTION_COLUMNS, 1)
        )
    )


def with_predicted_zones(rides: DataFrame, model: DataFrame) -> DataFrame:
    """Join predictions to batch or streaming rides with assigned zones. The fixed-size model is safe to broadcast."""
    return rides.join(broadcast(model), _ORIGIN_KEYS).select(
        "msg_offset", col("zone").alias("actual_zone"), *PREDICTION_COLUMNS
    )


def predict_dropoff_area(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on rides before `trained_until` and predict the top three destination zones for each held-out ride."""
    train_rides, test_rides = split_by_time(
        assign_ride_zones(read_rides(spark, data_dir)), trained_until
    )
    return with_predicted_zones(
        test_rides,
        publish_table(train(train_rides), f"{resolve_job_folder(spark, folder)}/model"),
    )
