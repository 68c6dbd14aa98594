"""Dispatch optimization: nearest vacant taxi search and fleet size reduction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    least,
    monotonically_increasing_id,
    when,
)

from curbflow.functions.geo import in_bbox
from curbflow.operators.components import connected_components
from curbflow.operators.matching import match_nearby
from curbflow.operators.nearest import find_nearest_offers
from curbflow.operators.ordered import OrderedGroups, max_before
from curbflow.operators.rides import (
    DROPOFF_POINT,
    PICKUP_POINT,
    RIDE_DEDUP_KEY,
    deduplicate_rides,
    locate_rides,
    timed,
)
from curbflow.scratch import materialize
from curbflow.sources.tables import read_rides

# Maximum time and distance from its drop-off within which a taxi is considered available for a pick-up.
VACANT_SECS, VACANT_METRES = 600, 500

# Turnaround time bounds and maximum distance between a vehicle's drop-off and its next pick-up.
LEAST_TURN_SECS = 60
MOST_TURN_SECS = 900
TURN_METRES = 400


def find_nearest_vacancies(rides: DataFrame) -> DataFrame:
    """Match each pick-up in the city to the nearest drop-off of another still-vacant taxi, or nulls if none."""
    # Numeric surrogate keys are much cheaper to shuffle than medallions. Materialize so all tasks see the same IDs.
    taxis = materialize(
        rides.groupBy("medallion")
        .count()
        .withColumn("taxi", monotonically_increasing_id())
    )
    valid_rides = timed(rides).join(taxis, "medallion")
    valid_rides = materialize(
        valid_rides.select(
            "msg_offset", "taxi", "pickup_s", "dropoff_s", *PICKUP_POINT, *DROPOFF_POINT
        )
    )
    pickups = valid_rides.filter(in_bbox(*PICKUP_POINT)).selectExpr(
        "msg_offset AS seeker",
        "taxi AS seeker_owner",
        "pickup_s AS at_s",
        "pickuplon AS seeker_lon",
        "pickuplat AS seeker_lat",
    )
    nearest = find_nearest_offers(
        pickups,
        _build_vacancies(valid_rides, taxis),
        VACANT_METRES,
        VACANT_SECS,
        keep_unserved=True,
        outline=_approximate_members(valid_rides),
    )
    # The search drops pick-ups with a null offset. If there are none, this filter only reads Parquet statistics.
    null_offset_pickups = pickups.filter("seeker IS NULL").select("seeker")
    return nearest.unionByName(
        null_offset_pickups, allowMissingColumns=True
    ).selectExpr(
        "seeker AS msg_offset",
        "offer AS vacant_offset",
        "metres",
        "at_s - from_s AS free_secs",
    )


def _approximate_members(rides: DataFrame) -> DataFrame:
    """Return the times and locations of all pick-ups and vacancies in one scan, assuming no vacancy ends early."""
    pickup = "pickup_s, pickup_s, pickuplon, pickuplat, true"
    vacancy = f"dropoff_s, dropoff_s + {VACANT_SECS}, dropofflon, dropofflat, false"
    endpoints = rides.selectExpr(
        f"stack(2, {pickup}, {vacancy}) AS (from_s, until_s, lon, lat, is_seeker)"
    )
    return endpoints.filter(in_bbox("lon", "lat")).withColumn(
        "is_offer", ~col("is_seeker")
    )


def _build_vacancies(rides: DataFrame, taxis: DataFrame) -> DataFrame:
    """Build a vacancy interval (an offer) for each drop-off in the city, truncated at the taxi's next pick-up.

    Events are sorted by descending time, with drop-offs first on ties, so the last preceding pick-up row
    is the earliest pick-up strictly after the drop-off.
    """
    is_pickup = col("is_pickup") == 1
    events = rides.selectExpr(
        "taxi",
        "msg_offset",
        "stack(2, -dropoff_s, 0, dropofflon, dropofflat, -pickup_s, 1, NULL, NULL) AS (back_s, is_pickup, lon, lat)",
    ).filter(is_pickup | in_bbox("lon", "lat"))
    group_sizes = taxis.filter("medallion IS NOT NULL").selectExpr(
        "taxi", "2 * count AS count"
    )
    dropoff_s = -col("back_s")
    next_pickup_s = -col("next_back_s")
    return (
        OrderedGroups(
            events, ["taxi"], ["back_s", "is_pickup", "msg_offset"], sizes=group_sizes
        )
        .annotate(next_back_s=max_before(when(is_pickup, col("back_s"))))
        .filter(~is_pickup)
        .withColumns(
            {
                "from_s": dropoff_s,
                "until_s": least(dropoff_s + VACANT_SECS, next_pickup_s - 1),
            }
        )
        .selectExpr(
            "msg_offset AS offer", "taxi AS owner", "from_s", "until_s", "lon", "lat"
        )
    )


def build_ride_chains(rides: DataFrame) -> DataFrame:
    """Link each deduplicated ride to the `next_offset` its vehicle could serve and the first ride of its chain.

    The links are a maximal matching of drop-offs with later pick-ups, so no two chains can be merged.
    """
    valid_rides = timed(locate_rides(rides)).filter("dropoff_s > pickup_s")
    valid_rides = deduplicate_rides(
        valid_rides, RIDE_DEDUP_KEY, keep=[*PICKUP_POINT, *DROPOFF_POINT]
    )
    valid_rides = materialize(valid_rides.drop("medallion", "licenseid"))
    dropoffs = valid_rides.selectExpr(
        "msg_offset AS seeker",
        "msg_offset AS seeker_owner",
        "dropoff_s AS at_s",
        "dropofflon AS seeker_lon",
        "dropofflat AS seeker_lat",
    )
    pickups = valid_rides.selectExpr(
        "msg_offset AS offer",
        "msg_offset AS owner",
        f"pickup_s - {MOST_TURN_SECS} AS from_s",
        f"pickup_s - {LEAST_TURN_SECS} AS until_s",
        "pickuplon AS lon",
        "pickuplat AS lat",
    )
    matches = match_nearby(
        dropoffs, pickups, TURN_METRES, MOST_TURN_SECS - LEAST_TURN_SECS
    )
    # Matched rides have nearby offsets, so range partitioning by offset keeps most of each chain in one partition.
    chains = connected_components(
        matches.selectExpr("seeker AS a", "offer AS b").repartitionByRange("a")
    )

    # Rides in a chain start over a minute apart, so the data's time span bounds the window partition size.
    chain_window = Window.partitionBy(coalesce("component", "msg_offset")).orderBy(
        "pickup_s"
    )
    return (
        valid_rides.join(
            matches.selectExpr("seeker AS msg_offset", "offer AS next_offset"),
            "msg_offset",
            "left",
        )
        .join(chains.withColumnRenamed("node", "msg_offset"), "msg_offset", "left")
        .select(
            "msg_offset",
            "next_offset",
            first("msg_offset").over(chain_window).alias("chain_id"),
        )
    )


def nearest_vacant_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pick-up in the city, find the nearest other taxi that had recently become vacant, if any."""
    return find_nearest_vacancies(read_rides(spark, data_dir))


def chain_rides_into_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain rides that one vehicle could serve consecutively; the number of chains is a sufficient fleet size."""
    return build_ride_chains(read_rides(spark, data_dir))
