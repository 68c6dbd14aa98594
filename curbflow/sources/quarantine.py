"""Quarantine or fail on malformed messages, which decoders mark as not `readable`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from curbflow.functions.columns import require
from curbflow.sources.tables import BINARY_LOG_SCHEMA

# Messages from a log have an offset; messages from a directory of text files have a file name.
QUARANTINE_SCHEMA = f"{BINARY_LOG_SCHEMA}, file_name string"


def drop_decoded_payloads(decoded: DataFrame) -> DataFrame:
    """Set successfully decoded payloads to null to avoid storing both the raw and decoded data."""
    return decoded.withColumn("payload", when(~col("readable"), col("payload")))


def select_unreadable_messages(decoded: DataFrame) -> DataFrame:
    """Return malformed messages as `QUARANTINE_SCHEMA` rows, preserving the original payload bytes."""
    file_name = (
        col("file_name") if "file_name" in decoded.columns else lit(None).cast("string")
    )
    payload = col("payload").cast("binary")
    return decoded.filter("NOT readable").select(
        "msg_offset", "arrived_at", payload, file_name.alias("file_name")
    )


def require_readable(decoded: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing the job on any malformed message."""
    return decoded.filter(
        require(
            col("readable"),
            format_string("unreadable message at offset %d", "msg_offset"),
        )
    )
