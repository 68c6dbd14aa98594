"""Ingestion jobs that decode a stream, forward valid messages and quarantine malformed ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from curbflow.catalog import register_rides
from curbflow.functions.json_text import has_key, is_json_object
from curbflow.functions.numbers import finite
from curbflow.functions.text import is_not_blank
from curbflow.functions.times import parse_epoch_seconds, utc_date
from curbflow.schemas import COMPACT_RIDE, RIDE, RIDE_COLUMNS, column_ddl
from curbflow.scratch import cached
from curbflow.sinks.console import Sink
from curbflow.sources.json_messages import decode_json
from curbflow.sources.quarantine import (
    QUARANTINE_SCHEMA,
    require_readable,
    drop_decoded_payloads,
    select_unreadable_messages,
)
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import StreamJob


class Passthrough(StreamJob):
    """Forwards non-null, non-blank messages unchanged to the `messages` table and any `sinks`."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, sinks: Sequence[Sink] = ()
    ):
        super().__init__(spark, folder)
        self.messages = self.append_only_table(
            "messages", "msg_offset bigint, payload string"
        )
        self.sinks = sinks

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.filter(is_not_blank("payload")).select("msg_offset", "payload")

    def write(self, batch: DataFrame, label: str) -> None:
        self.messages.append(batch, label)
        for sink in self.sinks:
            sink.append(self.messages.read_written(label), label)

    def result(self) -> DataFrame:
        return self.messages.read()


class EnvelopeFilter(Passthrough):
    """Forwards JSON objects that have a top-level `value` key, regardless of its value."""

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.filter(
            has_key("payload", "value") & is_json_object("payload")
        ).select("msg_offset", "payload")


class JsonIngestion(StreamJob):
    """Stores a stream's JSON objects as typed rows and also writes them to any `sinks`.

    Malformed messages go to the `quarantine` table, or fail the job if `strict` is set.
    """

    record: StructType

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        sinks: Sequence[Sink] = (),
        strict: bool = False,
    ):
        super().__init__(spark, folder)
        self.rides = self.append_only_table(
            "rides", f"msg_offset bigint, {column_ddl(self.record)}"
        )
        self.quarantine = self.append_only_table("quarantine", QUARANTINE_SCHEMA)
        self.sinks, self.strict = sinks, strict

    def transform(self, messages: DataFrame) -> DataFrame:
        decoded = drop_decoded_payloads(decode_json(messages, self.record))
        return require_readable(decoded) if self.strict else decoded

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            for sink in (self.rides, *self.sinks):
                sink.append(
                    batch.filter("readable").select(*self.rides.schema.names), label
                )
            self.quarantine.append(select_unreadable_messages(batch), label)

    def result(self) -> DataFrame:
        return self.rides.read()


class CompactIngestion(JsonIngestion):
    """Decodes nine-field rides."""

    record = COMPACT_RIDE


class RideIngestion(JsonIngestion):
    """Decodes 17-field rides and registers the stream as the SQL view `TaxiRides`."""

    record = RIDE

    def transform(self, messages: DataFrame) -> DataFrame:
        decoded = super().transform(messages)
        register_rides(decoded.filter("readable").select("msg_offset", *RIDE_COLUMNS))
        return decoded


class RideArchive(JsonIngestion):
    """Archives 17-field rides, including late arrivals, partitioned by drop-off date (null if unavailable)."""

    record = RIDE

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.rides = self.table(
            "rides",
            f"{self.rides.schema.toDDL()}, dropoff_date date",
            by_day="dropoff_date",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            super()
            .transform(messages)
            .withColumn("dropoff_date", utc_date(parse_epoch_seconds("dropofftime")))
        )

    def merge_small_files(self) -> None:
        """Compact date partitions with new rides since their last compaction, verifying that no rows are lost or added.

        Run this only while the stream is stopped.
        """
        self.rides.compact()

    def summary(self) -> DataFrame:
        by_date = self.result().groupBy("dropoff_date")
        return by_date.agg(
            count("*").alias("rides"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(finite("total")).alias("sum_total"),
        )


def echo_raw_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Echo the raw topic from the earliest offset, skipping null and blank messages."""
    return Passthrough(spark, folder).drain(
        stream_table(spark, data_dir, "raw_messages")
    )


def filter_envelopes_with_value(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Keep the JSON envelopes that have a `value` key."""
    return EnvelopeFilter(spark, folder).drain(
        stream_table(spark, data_dir, "envelope_messages")
    )


def select_all_rides_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Expose the raw topic as the typed view `TaxiRides` and stream all its rows."""
    return RideIngestion(spark, folder, strict=strict).drain(
        stream_table(spark, data_dir, "raw_messages")
    )


def decode_compact_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode the compact topic's UTF-8 JSON payloads into compact rides."""
    return CompactIngestion(spark, folder).drain(
        stream_table(spark, data_dir, "compact_messages")
    )


def archive_rides_by_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the raw topic by drop-off date, compact small files, and return a summary per date."""
    archive = RideArchive(spark, folder)
    archive.drain(stream_table(spark, data_dir, "raw_messages"))
    archive.merge_small_files()
    return archive.summary()
