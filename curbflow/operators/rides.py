"""Ride projections and filters shared by most jobs. All except `deduplicate_rides` also support streaming."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from curbflow.functions.columns import evaluate_once
from curbflow.functions.geo import cell_id, in_bbox
from curbflow.functions.text import normalize_id
from curbflow.functions.times import HOUR, parse_epoch_seconds, processing_time
from curbflow.schemas import COMPACT_COLUMNS

ID_COLUMNS = ("medallion", "licenseid")
ENDPOINTS = ("pickup", "dropoff")
PICKUP_POINT = ("pickuplon", "pickuplat")
DROPOFF_POINT = ("dropofflon", "dropofflat")

# Composite keys using the columns added by `locate_rides` and `timed`. Rides have no id column.
ROUTE = ["pickup_cell", "dropoff_cell"]
RIDE_DEDUP_KEY = ["medallion", "licenseid", "pickup_s", "dropoff_s"]

# The minimum gap between a driver's rides that starts a new shift.
SHIFT_BREAK_SECS = 4 * HOUR


def timed(rides: DataFrame, *ends: str) -> DataFrame:
    """Keep rides with a valid timestamp at the given endpoints (default: both); add `<end>_s` in epoch seconds."""
    for end in ends or ENDPOINTS:
        rides = rides.withColumn(
            f"{end}_s", evaluate_once(parse_epoch_seconds(f"{end}time"))
        ).filter(f"{end}_s IS NOT NULL")
    return rides


def locate_rides(rides: DataFrame, *ends: str) -> DataFrame:
    """Keep rides whose given endpoints (default: both) are in the city bounding box; add the cell as `<end>_cell`."""
    for end in ends or ENDPOINTS:
        point = f"{end}lon", f"{end}lat"
        rides = rides.filter(in_bbox(*point)).withColumn(f"{end}_cell", cell_id(*point))
    return rides


def filter_valid_meter_readings(rides: DataFrame) -> DataFrame:
    """Keep rides whose metered duration and distance are plausible enough to compute a speed."""
    return rides.filter(
        "trip_time_in_secs >= 60 AND trip_distance > 0 AND trip_distance <= 100"
    )


def with_canonical_ids(rides: DataFrame) -> DataFrame:
    """Normalize ids so that reports do not count variants of one id as different taxis or drivers."""
    return rides.withColumns({name: normalize_id(name) for name in ID_COLUMNS})


def ride_ends(rides: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each ride into two endpoint rows in a single scan: `ride_end`, `time` (a string), `lon` and `lat`."""
    stack_args = ", ".join(
        f"'{end}', {end}time, {end}lon, {end}lat" for end in ENDPOINTS
    )
    return rides.selectExpr(
        *keep, f"stack(2, {stack_args}) AS (ride_end, time, lon, lat)"
    )


def extract_city_events(rides: DataFrame) -> DataFrame:
    """Return `ride_end`, `at_s` and `cell` for each pick-up and drop-off in the city with a valid timestamp."""
    return (
        ride_ends(rides)
        .filter(in_bbox("lon", "lat"))
        .select(
            "ride_end",
            evaluate_once(parse_epoch_seconds("time")).alias("at_s"),
            cell_id("lon", "lat").alias("cell"),
        )
        .filter("at_s IS NOT NULL")
    )


def to_compact_rides(rides: DataFrame, *keep: str) -> DataFrame:
    """Convert rides with two valid timestamps to the nine-field compact schema, with times in epoch milliseconds."""
    millis = {f"{end}time": col(f"{end}_s") * 1000 for end in ENDPOINTS}
    return timed(rides).withColumns(millis).select(*keep, *COMPACT_COLUMNS)


def enrichment_columns(processed_at: datetime | None = None) -> list[Column]:
    """Return the columns of an enriched ride record, in order: medallion, processing time and drop-off cell."""
    return [col("medallion"), processing_time(processed_at), cell_id(*DROPOFF_POINT)]


def deduplicate_rides(
    rides: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `keys`, retaining the lowest `msg_offset` and that row's `keep` columns."""
    first_values = [min_by(name, "msg_offset").alias(name) for name in keep]
    return rides.groupBy(*keys).agg(
        F.min("msg_offset").alias("msg_offset"), *first_values
    )
