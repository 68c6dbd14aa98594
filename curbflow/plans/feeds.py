"""Ingestion of the CSV, Avro and string-typed feeds, and reconciliation of the CSV files with the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, lit, when

from curbflow.schemas import RIDE, RIDE_COLUMNS, select_fields
from curbflow.scratch import resolve_job_folder, materialize
from curbflow.sinks.tables import publish_table
from curbflow.sources.avro_messages import decode_avro
from curbflow.sources.csv_lines import (
    accepted_rides,
    parse_compact_lines,
    parse_lines,
    read_lines,
)
from curbflow.sources.json_messages import decode_valid_json
from curbflow.sources.quarantine import (
    drop_decoded_payloads,
    select_unreadable_messages,
)
from curbflow.sources.tables import read_table
from curbflow.sources.text_records import cast_text_records


def reconcile_feeds(csv_lines: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Return the rides that differ between a log of CSV lines and the raw topic.

    A ride is `lost` if missing from the topic and `unexpected` if missing from the CSV; otherwise it may differ
    in `count` or maximum `total`. Both sources are unioned and aggregated together to avoid a join.
    """
    key_cols = ["medallion", "licenseid", "pickuptime"]
    valid_lines = parse_lines(csv_lines.distinct()).filter("verdict = 'ok'")
    messages = decode_valid_json(
        raw_messages,
        select_fields(RIDE, "medallion", "licenseId", "pickUpTime", "total"),
    )
    in_csv, total = col("in_csv"), col("total")
    mismatch_type = (
        when(col("messages") == 0, "lost")
        .when(col("csv_lines") == 0, "unexpected")
        .when(col("csv_lines") != col("messages"), "count")
        .when(~equal_null("csv_total", "topic_total"), "total")
    )
    return (
        valid_lines.select(*key_cols, total, lit(True).alias("in_csv"))
        .unionByName(messages.select(*key_cols, total, lit(False).alias("in_csv")))
        .filter("medallion != '' AND licenseid != '' AND pickuptime != ''")
        .groupBy(*key_cols)
        .agg(
            count_if(in_csv).alias("csv_lines"),
            count_if(~in_csv).alias("messages"),
            F.max(when(in_csv, total)).alias("csv_total"),
            F.max(when(~in_csv, total)).alias("topic_total"),
        )
        .select(*key_cols, mismatch_type.alias("difference"), "csv_lines", "messages")
        .filter("difference IS NOT NULL")
    )


def load_csv_rides(
    spark: SparkSession,
    csv_folder: str,
    folder: str | None = None,
    strict: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read a folder of ride CSV files into compact rides, with the drop-off time as `event_time`.

    Rejected lines go to the `quarantine` table. With `strict`, the first rejected line fails the job.
    """
    parsed = parse_compact_lines(read_lines(spark, csv_folder, line_end=line_end))
    if strict:
        return accepted_rides(parsed, strict=True)
    parsed = materialize(parsed)
    rejected = parsed.filter("verdict != 'ok'").select(
        "file_name", "line_text", "verdict"
    )
    publish_table(rejected, f"{resolve_job_folder(spark, folder)}/quarantine")
    return accepted_rides(parsed)


def decode_avro_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode the Avro topic into typed rides; a malformed message yields a row of nulls and is quarantined."""
    decoded = materialize(
        drop_decoded_payloads(decode_avro(read_table(spark, data_dir, "avro_messages")))
    )
    publish_table(
        select_unreadable_messages(decoded),
        f"{resolve_job_folder(spark, folder)}/quarantine",
    )
    rides = decoded.select(
        "msg_offset", col("readable").alias("decoded"), *RIDE_COLUMNS
    )
    return rides.withColumn(
        "trip_time_in_secs", col("trip_time_in_secs").cast("bigint")
    )


def type_string_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string records to their target types; unparseable numbers become null and are counted."""
    return cast_text_records(read_table(spark, data_dir, "string_records"))


def reconcile_csv_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rides that were lost, added, duplicated or changed between the CSV files and the raw topic."""
    csv_lines = read_table(spark, data_dir, "ride_csv_lines")
    return reconcile_feeds(csv_lines, read_table(spark, data_dir, "raw_messages"))
