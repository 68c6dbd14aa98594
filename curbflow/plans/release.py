"""Anonymized trip counts for publication, with small groups of drivers generalized or suppressed.

Precise locations and times can identify people even without IDs. Rides are therefore reported only in
groups with enough distinct drivers, at the finest level that meets the threshold. Smaller groups roll up
to the next level. Those still too small at the city-day level are combined into a single `withheld` row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, when

from curbflow.functions.columns import floor_to_multiple
from curbflow.functions.geo import zone_id
from curbflow.functions.text import is_well_formed_id
from curbflow.functions.times import DAY, HOUR
from curbflow.operators.joins import anti_join_null_safe
from curbflow.operators.rides import locate_rides, timed, with_canonical_ids
from curbflow.scratch import RollingMaterializer, resolve_job_folder, materialize
from curbflow.sinks.tables import publish_table
from curbflow.sources.tables import read_rides

MIN_DRIVERS = 5

_AREA_COLUMNS = ["pickup_area", "dropoff_area"]
_GROUP_KEY = [*_AREA_COLUMNS, "period_s"]


def anonymize_trip_counts(
    rides: DataFrame, min_drivers: int = MIN_DRIVERS
) -> DataFrame:
    """Count `rides` per `level`, area pair and period. Each ride within the city is counted in exactly one row.

    Only well-formed license IDs count as drivers: a placeholder or truncated ID could double-count a driver.
    """
    valid_rides = with_canonical_ids(timed(locate_rides(rides), "pickup"))
    remaining = valid_rides.withColumn(
        "licenseid", when(is_well_formed_id("licenseid"), col("licenseid"))
    ).selectExpr(
        "pickup_cell AS pickup_area",
        "dropoff_cell AS dropoff_area",
        "pickup_s AS period_s",
        "licenseid",
        "1 AS rides",
    )
    ride_count = F.sum("rides").alias("rides")
    level_counts = []
    materializer = RollingMaterializer()
    for level, key_exprs in _generalization_levels().items():
        remaining = materializer.store(
            remaining.withColumns(key_exprs)
            .groupBy(*_GROUP_KEY, "licenseid")
            .agg(ride_count)
        )
        groups = remaining.groupBy(*_GROUP_KEY).agg(
            ride_count, count("licenseid").alias("drivers")
        )
        publishable = materialize(groups.filter(col("drivers") >= min_drivers))
        level_counts.append(publishable.withColumn("level", lit(level)))
        remaining = anti_join_null_safe(remaining, publishable.select(_GROUP_KEY))
    withheld = remaining.groupBy(lit("withheld").alias("level")).agg(ride_count)
    return (
        reduce(DataFrame.unionByName, level_counts)
        .unionByName(withheld, allowMissingColumns=True)
        .select(
            "level",
            *_AREA_COLUMNS,
            timestamp_seconds("period_s").alias("period_start"),
            "rides",
        )
    )


def _generalization_levels() -> dict[str, dict[str, Column]]:
    """Map each level to the column expressions that generalize the previous level's grouping key."""
    return {
        "cell_hour": {"period_s": floor_to_multiple("period_s", HOUR)},
        "zone_hour": {area: zone_id(area) for area in _AREA_COLUMNS},
        "zone_day": {"period_s": floor_to_multiple("period_s", DAY)},
        "city_day": dict.fromkeys(_AREA_COLUMNS, lit(None).cast("int")),
    }


def release_trip_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the `trip_counts` table, with each row at the finest level that has at least five distinct drivers."""
    counts = anonymize_trip_counts(read_rides(spark, data_dir))
    return publish_table(counts, f"{resolve_job_folder(spark, folder)}/trip_counts")
