"""Republish typed Avro rides to the raw JSON topic so that all of its consumers can process them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import FloatType

from curbflow.functions.numbers import finite
from curbflow.schemas import RIDE
from curbflow.sinks.records import encode_json_record
from curbflow.sources.avro_messages import decode_avro
from curbflow.sources.tables import stream_table
from curbflow.streaming.enrichment import Publisher


class AvroBridge(Publisher):
    """Publishes each Avro ride as one JSON message. JSON has no NaN or infinity, so these become null."""

    record = RIDE
    own_topic = "raw"

    def transform(self, messages: DataFrame) -> DataFrame:
        rides = decode_avro(messages)
        field_columns = [
            (finite if field.dataType == FloatType() else col)(field.name.lower()).cast(
                field.dataType
            )
            for field in RIDE
        ]
        json_record = encode_json_record(rides, field_columns, RIDE).cast("binary")
        payload = when(col("readable"), json_record).otherwise(col("payload"))
        return rides.select(
            "msg_offset", "arrived_at", "readable", payload.alias("payload")
        )


def bridge_avro_to_json_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the topic of typed Avro rides into a raw JSON topic, and return the published rides."""
    return AvroBridge(spark, folder).drain(
        stream_table(spark, data_dir, "avro_messages")
    )
