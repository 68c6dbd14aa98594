"""Repair meter and publisher errors where the correct value can be inferred.

Repairs are returned separately and never overwrite the stored rides.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    lower,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from curbflow.functions.columns import evaluate_once
from curbflow.functions.geo import cell_id, in_bbox
from curbflow.functions.json_text import object_entries
from curbflow.functions.numbers import is_finite, parse_number
from curbflow.functions.text import normalize_id
from curbflow.functions.times import MINUTE, parse_epoch_seconds
from curbflow.operators.ordered import OrderedGroups, max_before
from curbflow.operators.rides import DROPOFF_POINT, ENDPOINTS, ID_COLUMNS
from curbflow.schemas import RIDE, RIDE_COLUMNS, is_text
from curbflow.sources.json_messages import decode_json
from curbflow.sources.tables import read_rides, read_table

# How long a taxi is assumed to remain at its last drop-off location.
MAX_DONOR_AGE_SECS = 1800


def impute_pickups(rides: DataFrame) -> DataFrame:
    """Return rides with no pick-up point, imputed from the same taxi and driver's last drop-off if recent, else null.

    Donor and recipient rides are merged into one timeline to avoid pairwise comparisons.
    """
    is_recent = col("traceable") & (
        col("at_s") - col("donor.dropoff_s") <= MAX_DONOR_AGE_SECS
    )
    return (
        OrderedGroups(
            rides,
            ["licenseid", "medallion"],
            ["at_s", "in_need", "msg_offset"],
            prepare=_build_imputation_events,
        )
        .annotate(donor=max_before("offered"))
        .filter("in_need = 1")
        .withColumn("donor", when(is_recent, col("donor")))
        .select(
            "msg_offset", "donor.msg_offset", "donor.dropofflon", "donor.dropofflat"
        )
        .toDF("msg_offset", "donor_offset", "lon", "lat")
        .withColumn("cell", cell_id("lon", "lat"))
    )


def _build_imputation_events(rides: DataFrame) -> DataFrame:
    """Emit each ride's donor and recipient events, if any. A ride becomes a donor after the later of its timestamps."""
    has_pickup = (
        is_finite("pickuplon")
        & is_finite("pickuplat")
        & expr("pickuplon != 0 OR pickuplat != 0")
    )
    events_expr = """
        stack(2,
              0, can_donate, greatest(dropoff_s, pickup_s + 1), struct(dropoff_s, msg_offset, dropofflon, dropofflat),
              1, NOT recorded, coalesce(pickup_s, 0), NULL) AS (in_need, applies, at_s, offered)
    """
    return (
        rides.withColumns(
            {
                f"{endpoint}_s": parse_epoch_seconds(f"{endpoint}time")
                for endpoint in ENDPOINTS
            }
        )
        .withColumn(
            "traceable",
            expr(
                "medallion IS NOT NULL AND licenseid IS NOT NULL AND pickup_s IS NOT NULL"
            ),
        )
        .withColumn(
            "can_donate",
            expr("traceable AND dropoff_s IS NOT NULL") & in_bbox(*DROPOFF_POINT),
        )
        .withColumn("recorded", has_pickup)
        .selectExpr("medallion", "licenseid", "msg_offset", "traceable", events_expr)
        .filter("applies")
    )


def repair_common_errors(rides: DataFrame) -> DataFrame:
    """Fix common errors and add `repairs`, a comma-separated list of the fixes applied (null if none).

    IDs are trimmed and uppercased if that makes them well-formed. Swapped or wrongly signed coordinates are
    corrected if that puts them in the city. Durations that match the elapsed time in minutes become seconds.
    """
    rides = rides.withColumn("repairs", lit(None).cast("string"))
    for name in ID_COLUMNS:
        normalized = normalize_id(name)
        rides = _apply_repair(rides, name, normalized != col(name), {name: normalized})

    for endpoint in ENDPOINTS:
        lon, lat = f"{endpoint}lon", f"{endpoint}lat"
        new_lon = -greatest(F.abs(lon), F.abs(lat))
        new_lat = least(F.abs(lon), F.abs(lat))
        rides = _apply_repair(
            rides,
            f"{endpoint}_point",
            ~in_bbox(lon, lat) & in_bbox(new_lon, new_lat),
            {lon: new_lon, lat: new_lat},
        )

    rides = rides.withColumn(
        "_clock_secs",
        evaluate_once(
            parse_epoch_seconds("dropofftime") - parse_epoch_seconds("pickuptime")
        ),
    )
    elapsed_minutes = col("_clock_secs") / MINUTE
    is_in_minutes = (elapsed_minutes >= 2) & (
        F.abs(col("trip_time_in_secs") - elapsed_minutes) < 1
    )
    return _apply_repair(
        rides, "duration", is_in_minutes, {"trip_time_in_secs": col("_clock_secs")}
    ).drop("_clock_secs")


def _apply_repair(
    rides: DataFrame, repair_name: str, condition: Column, values: dict[str, Column]
) -> DataFrame:
    """For rows matching `condition`, set `values` and append `repair_name` to `repairs`."""
    values = {**values, "repairs": concat_ws(",", "repairs", lit(repair_name))}
    updates = {
        name: when(col("_applies"), value).otherwise(col(name))
        for name, value in values.items()
    }
    return (
        rides.withColumn("_applies", evaluate_once(condition))
        .withColumns(updates)
        .drop("_applies")
    )


def recover_rides(messages: DataFrame) -> DataFrame:
    """Return rides where lenient parsing finds more fields than strict parsing, with a `recovered_fields` count.

    Lenient parsing matches keys case-insensitively and accepts quoted numbers. Strictly parsed values
    take precedence, and only messages with missing fields are reparsed.
    """
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in RIDE_COLUMNS))
    return (
        decode_json(messages, RIDE)
        .withColumn("missed", evaluate_once(null_count))
        .filter("readable AND missed > 0")
        .withColumn("members", evaluate_once(object_entries("payload")))
        .withColumns(
            {f"_{name}": _last_value(col("members"), name) for name in RIDE_COLUMNS}
        )
        .withColumns({field.name.lower(): _strict_or_lenient(field) for field in RIDE})
        .select(
            "msg_offset",
            *RIDE_COLUMNS,
            evaluate_once(col("missed") - null_count).alias("recovered_fields"),
        )
        .filter("recovered_fields > 0")
    )


def _last_value(entries: Column, lower_case_key: str) -> Column:
    matching = F.filter(entries, lambda entry: lower(entry["key"]) == lower_case_key)
    return try_element_at(matching, lit(-1))["value"]


def _strict_or_lenient(field: StructField) -> Column:
    name = field.name.lower()
    return coalesce(
        name, f"_{name}" if is_text(field) else parse_number(f"_{name}", field.dataType)
    )


def repair_missing_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing pick-up points from the same taxi's previous drop-off."""
    return impute_pickups(read_rides(spark, data_dir))


def repair_meter_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected rows for rides with padded IDs, swapped or unsigned coordinates, or durations in minutes."""
    return (
        repair_common_errors(read_rides(spark, data_dir))
        .filter("repairs IS NOT NULL")
        .drop("arrived_at")
    )


def salvage_drifted_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover raw message fields that fail to parse because of key case mismatches or quoted numbers."""
    return recover_rides(read_table(spark, data_dir, "raw_messages"))
