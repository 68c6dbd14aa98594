"""Data quality checks: ride validation, faulty meter detection, schema drift and column profiling."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    min_by,
    size,
    sqrt,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
)

from curbflow.functions.columns import true_condition_names, evaluate_once
from curbflow.functions.geo import in_bbox
from curbflow.functions.json_text import (
    is_json_object,
    json_type_of,
    object_entries,
    tag_strings,
)
from curbflow.functions.numbers import finite, is_finite
from curbflow.functions.text import normalize_id, is_not_blank, is_well_formed_id
from curbflow.functions.times import is_valid_time
from curbflow.operators.rides import DROPOFF_POINT, PICKUP_POINT
from curbflow.schemas import RIDE, is_text
from curbflow.scratch import resolve_job_folder, materialize
from curbflow.sinks.tables import publish_table
from curbflow.sources.tables import read_rides, read_table

TOTAL_COMPONENTS = ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")
TOTAL_TOLERANCE = 0.01

# A meter is suspect if its fault rate is more than this many standard deviations above the fleet rate.
SUSPECT_Z = 3.0


def ride_fault_conditions() -> dict[str, Column]:
    """Map each fault name to the condition that detects it. A null result means no fault."""
    valid_times = is_valid_time("pickuptime") & is_valid_time("dropofftime")
    in_city = in_bbox(*PICKUP_POINT) & in_bbox(*DROPOFF_POINT)
    expected_total = reduce(
        add, (col(name).cast("double") for name in TOTAL_COMPONENTS)
    )
    return {
        "bad_id": ~(is_well_formed_id("medallion") & is_well_formed_id("licenseid")),
        "bad_time": ~valid_times,
        # Valid timestamp strings sort chronologically, so they can be compared without parsing.
        "backwards": (col("dropofftime") < col("pickuptime")) & valid_times,
        "outside_box": ~in_city.eqNullSafe(True),
        "bad_total": ~is_finite("total") | (col("total") < 0),
        "total_mismatch": F.abs(finite(col("total") - expected_total))
        > TOTAL_TOLERANCE,
    }


def _has_any_fault(conditions: dict[str, Column]) -> Column:
    return reduce(or_, conditions.values()).eqNullSafe(True)


def split_by_faults(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rides into clean and faulty DataFrames, adding a `faults` array to the latter."""
    conditions = ride_fault_conditions()
    is_faulty = _has_any_fault(conditions)
    return rides.filter(~is_faulty), rides.filter(is_faulty).withColumn(
        "faults", true_condition_names(conditions)
    )


def compute_meter_fault_rates(rides: DataFrame) -> DataFrame:
    """Compute each taxi's fault rate and its z-score against the fleet-wide rate."""
    taxi_counts = materialize(
        rides.filter("medallion IS NOT NULL")
        .groupBy(normalize_id("medallion").alias("medallion"))
        .agg(
            F.count("*").alias("rides"),
            count_if(_has_any_fault(ride_fault_conditions())).alias("faulty_rides"),
        )
    )
    rate = col("fault_rate")
    fleet_rate = col("fleet_rate")
    return (
        taxi_counts.withColumn("fault_rate", col("faulty_rides") / col("rides"))
        .withColumn(
            "fleet_rate",
            taxi_counts.agg(F.sum("faulty_rides") / F.sum("rides")).scalar(),
        )
        .withColumn(
            "z_score",
            try_divide(
                rate - fleet_rate, sqrt(fleet_rate * (1 - fleet_rate) / col("rides"))
            ),
        )
        .withColumn("is_suspect", (col("z_score") > SUSPECT_Z).eqNullSafe(True))
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each observed top-level key and JSON type, with a `verdict` against the declared ride schema."""
    field_types = [
        (field.name, "string" if is_text(field) else "number") for field in RIDE
    ]
    expected_type = try_element_at(
        map_from_arrays(*(lit(list(items)) for items in zip(*field_types))),
        "field_name",
    )
    verdict = (
        when(expected_type.isNull(), "unknown_key")
        .when(col("json_kind").isin(lit("null"), expected_type), "ok")
        .otherwise("wrong_kind")
    )
    return (
        messages.withColumn(
            "members",
            evaluate_once(
                when(is_json_object("payload"), object_entries(tag_strings("payload")))
            ),
        )
        .select("arrived_at", inline(_deduplicate_entries(col("members"))))
        .groupBy("key", json_type_of("value").alias("json_kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("field_name", substr("key", lit(2)))
        .select(
            "field_name",
            "json_kind",
            "messages",
            "first_seen",
            "last_seen",
            verdict.alias("verdict"),
        )
    )


def _deduplicate_entries(entries: Column) -> Column:
    keys = entries["key"]
    last_per_key = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_per_key
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Return one row per string column with its null, blank and distinct counts, max length and most frequent value."""
    counts = (
        records.unpivot([], records.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns = records.sparkSession.tvf.explode(lit(records.columns)).toDF(
        "column_name"
    )
    value, count = col("value"), col("count")
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_values"),
            F.sum(when(value.isNotNull() & ~is_not_blank(value), count)).alias(
                "blank_values"
            ),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), count)).alias("top_count"),
        )
        .fillna(0, ["null_values", "blank_values", "top_count"])
    )


def validate_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split rides into the `clean` and `quarantine` tables and return one row per fault found."""
    folder = resolve_job_folder(spark, folder)
    rides = read_rides(spark, data_dir)
    clean, faulty = split_by_faults(rides)
    clean = publish_table(clean, f"{folder}/clean")
    faulty = publish_table(faulty, f"{folder}/quarantine")
    if (output_count := clean.count() + faulty.count()) != (
        input_count := rides.count()
    ):
        raise RuntimeError(
            f"{input_count} rides were checked but {output_count} were stored"
        )
    return faulty.select("msg_offset", explode("faults").alias("fault"))


def find_faulty_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each taxi's fault rate with the fleet rate to flag meters for inspection."""
    return compute_meter_fault_rates(read_rides(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and JSON types observed in the raw topic with the declared schema."""
    return detect_schema_drift(read_table(spark, data_dir, "raw_messages"))


def profile_string_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the string records before type casting."""
    return profile_columns(read_table(spark, data_dir, "string_records"))
