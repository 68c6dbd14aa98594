"""Serialize rows as JSON records for topics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from curbflow.sinks.console import Sink

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


class SinkSchemaMismatchError(ValueError):
    """Raised when the input columns do not match the sink's schema."""


def bind_to_schema(
    rows: DataFrame, columns: Sequence[Column], schema: StructType
) -> list[Column]:
    """Alias columns to the sink's field names by position. Raise on a count or type mismatch instead of casting."""
    input_schema = rows.select(*columns).schema
    if len(input_schema) != len(schema):
        raise SinkSchemaMismatchError(
            f"the sink takes {len(schema)} columns {schema.names}, not {len(input_schema)}"
        )
    for position, (actual, expected) in enumerate(zip(input_schema, schema), start=1):
        if actual.dataType != expected.dataType:
            raise SinkSchemaMismatchError(
                f"column {position} is {actual.dataType.simpleString()},"
                f" but the sink's field {expected.name} is {expected.dataType.simpleString()}"
            )
    return [column.alias(name) for column, name in zip(columns, schema.names)]


def encode_json_record(
    rows: DataFrame, columns: Sequence[Column], schema: StructType
) -> Column:
    """Encode the columns as a JSON object keyed by the schema's field names, including null fields."""
    return to_json(struct(*bind_to_schema(rows, columns, schema)), JSON_OPTIONS)


@dataclass(frozen=True)
class JsonSink:
    """A sink that publishes each row to a topic as a JSON object."""

    topic: Sink

    def append(self, rows: DataFrame, label: str) -> None:
        self.topic.append(
            rows.select(to_json(struct("*"), JSON_OPTIONS).alias("payload")), label
        )
