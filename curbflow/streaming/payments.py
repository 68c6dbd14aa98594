"""Enrich the compact ride stream with payment details from the raw topic.

Spark's stream-stream join would drop matches when a topic lags behind the watermark, send all redeliveries
of a ride to one task, and never emit the final unmatched messages. Instead, messages from both streams are
buffered in a table, and each micro-batch is joined with the messages that arrived around the same time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros, unix_seconds

from curbflow.functions.columns import floor_to_multiple, overlapping_slots
from curbflow.functions.times import MINUTE, parse_epoch_millis
from curbflow.operators.loads import arrival_date
from curbflow.operators.ranges import Ranges
from curbflow.schemas import COMPACT_RIDE, RIDE, select_fields
from curbflow.sources.json_messages import decode_valid_json
from curbflow.sources.tables import LOG_HEADER_SCHEMA, stream_table
from curbflow.streaming.job import StreamJob

MATCH_WINDOW_SECS = 10 * MINUTE

_KEY_FIELDS = ("medallion", "licenseId", "pickUpTime")
_PAYMENT_SCHEMA = "payment_type string, tip_amount float"


class PaymentMatcher(StreamJob):
    """Joins each compact message with the raw messages for the same ride that arrive within ten minutes of it."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        message_schema = (
            f"{LOG_HEADER_SCHEMA}, medallion string, licenseid string, pickuptime bigint, {_PAYMENT_SCHEMA},"
            " is_raw boolean, batch string, arrived_s bigint, arrival_date date"
        )
        self.messages = self.table(
            "messages", message_schema, by_day="arrival_date", sort_by="arrived_s"
        )
        pair_schema = f"compact_offset bigint, raw_offset bigint, medallion string, {_PAYMENT_SCHEMA}"
        self.pairs = self.append_only_table("pairs", pair_schema)

    def transform(
        self, compact_messages: DataFrame, raw_messages: DataFrame
    ) -> DataFrame:
        compact = decode_valid_json(
            compact_messages, select_fields(COMPACT_RIDE, *_KEY_FIELDS)
        ).withColumn("is_raw", lit(False))
        raw = decode_valid_json(
            raw_messages,
            select_fields(RIDE, *_KEY_FIELDS, "payment_type", "tip_amount"),
        )
        raw = raw.withColumns(
            {"pickuptime": parse_epoch_millis("pickuptime"), "is_raw": lit(True)}
        )
        arrival_cols = {
            "arrived_s": unix_seconds("arrived_at"),
            "arrival_date": arrival_date(),
        }
        return raw.unionByName(compact, allowMissingColumns=True).withColumns(
            arrival_cols
        )

    def write(self, batch: DataFrame, label: str) -> None:
        """Buffer the batch and append its matches. Each pair is written by the batch containing its later message."""
        self.messages.append(batch.withColumn("batch", lit(label)), label)
        incoming = self.messages.read_written(label)
        arrival_ranges = Ranges.covering(incoming, "arrived_s", reach=MATCH_WINDOW_SECS)
        candidates = self.messages.read(
            arrival_ranges.days(self.messages.days())
        ).filter(arrival_ranges.overlap("arrived_s"))
        earlier = candidates.filter(col("batch") != label)
        self.pairs.append(
            _join_payments(incoming, candidates).unionByName(
                _join_payments(earlier, incoming)
            ),
            label,
        )

    def result(self) -> DataFrame:
        """Return all matched pairs, plus a null-padded row for each compact message that is still unmatched."""
        pairs = self.pairs.read()
        compact = (
            self.messages.read()
            .filter("NOT is_raw")
            .selectExpr("msg_offset AS compact_offset", "medallion")
        )
        unmatched = compact.join(
            pairs.select("compact_offset").distinct(), "compact_offset", "left_anti"
        )
        return pairs.unionByName(unmatched, allowMissingColumns=True)


def _join_payments(left_messages: DataFrame, right_messages: DataFrame) -> DataFrame:
    """Join compact messages from the left input with raw messages from the right within the match window.

    The join key includes a time slot, so redeliveries are compared only with nearby messages and
    adaptive query execution can split a burst.
    """
    slot_secs = 4 * MATCH_WINDOW_SECS
    arrived_s = col("arrived_s")
    join_keys = [name.lower() for name in _KEY_FIELDS]
    compact = left_messages.filter("NOT is_raw").select(
        *join_keys,
        explode(
            overlapping_slots(
                arrived_s - MATCH_WINDOW_SECS, arrived_s + MATCH_WINDOW_SECS, slot_secs
            )
        ).alias("slot"),
        col("msg_offset").alias("compact_offset"),
        unix_micros("arrived_at").alias("compact_micros"),
    )
    raw = right_messages.filter("is_raw").withColumn(
        "slot", floor_to_multiple(arrived_s, slot_secs)
    )
    return (
        compact.join(raw, [*join_keys, "slot"])
        .filter(
            F.abs(unix_micros("arrived_at") - col("compact_micros"))
            <= MATCH_WINDOW_SECS * 1_000_000
        )
        .select(
            "compact_offset",
            col("msg_offset").alias("raw_offset"),
            "medallion",
            "payment_type",
            "tip_amount",
        )
    )


def match_compact_to_raw_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich compact rides with payment details, leaving nulls where no raw message arrives in time."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("compact_messages", "raw_messages")
    )
    return PaymentMatcher(spark, folder).drain(*streams)
