"""Batch encoding and decoding of rides as Avro messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from curbflow.schemas import METER_RIDE, RIDE_COLUMNS, TEXT_RIDE
from curbflow.scratch import resolve_job_folder
from curbflow.sinks.avro_records import encode_avro_record
from curbflow.sinks.tables import publish_table
from curbflow.sources.avro_messages import decode_avro
from curbflow.sources.quarantine import drop_decoded_payloads
from curbflow.sources.tables import MESSAGE_KEY, read_rides, read_table
from curbflow.sources.text_records import cast_text_records

_FITS_SCHEMA = "trip_time_in_secs <=> try_cast(trip_time_in_secs AS INT)"


def avro_messages(rides: DataFrame) -> DataFrame:
    """Encode the rides that fit the typed schema as a message log, counting filled nulls in `filled_fields`."""
    null_count = expr(
        " + ".join(f"int({name} IS NULL)" for name in RIDE_COLUMNS)
    ).alias("filled_fields")
    return rides.filter(_FITS_SCHEMA).select(
        "msg_offset",
        "arrived_at",
        encode_avro_record(METER_RIDE).alias("payload"),
        null_count,
    )


def decode_text_avro(messages: DataFrame) -> DataFrame:
    """Deduplicate and decode a partitioned log. Each row has a typed ride if `readable`, otherwise the raw payload."""
    typed_rides = cast_text_records(
        decode_avro(messages.distinct(), TEXT_RIDE, nullable=True)
    )
    failed_fields = when(col("readable"), col("failed_fields"))
    return drop_decoded_payloads(typed_rides).withColumn("failed_fields", failed_fields)


def publish_rides_as_avro(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the rides as typed Avro messages and return the hex-encoded payloads.

    The schema is non-nullable, so nulls become an empty string, 0 or NaN. Rides whose duration does not fit
    an INT are quarantined.
    """
    folder = resolve_job_folder(spark, folder)
    rides = read_rides(spark, data_dir)
    publish_table(rides.filter(f"NOT {_FITS_SCHEMA}"), f"{folder}/quarantine")
    published = publish_table(avro_messages(rides), f"{folder}/messages")
    return published.select(
        "msg_offset", F.hex("payload").alias("payload_hex"), "filled_fields"
    )


def decode_text_avro_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode Avro records of nullable strings and cast them to typed rides, deduplicating redelivered messages."""
    folder = resolve_job_folder(spark, folder)
    published = publish_table(
        decode_text_avro(read_table(spark, data_dir, "text_avro_messages")),
        f"{folder}/rides",
    )
    publish_table(
        published.filter("NOT readable").select(*MESSAGE_KEY, "arrived_at", "payload"),
        f"{folder}/quarantine",
    )
    return published.select(
        *MESSAGE_KEY, col("readable").alias("decoded"), *RIDE_COLUMNS, "failed_fields"
    )
