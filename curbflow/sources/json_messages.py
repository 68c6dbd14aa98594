"""Decode JSON messages into typed rows, for both batch and streaming DataFrames.

A message is valid (`readable`) if it is exactly one JSON object. Only top-level keys are read, matched
case-sensitively; for duplicate keys, the last value is used. A missing field, or a numeric field whose
value is not a JSON number of the declared type, becomes null without affecting the other fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_validate_utf8, when
from pyspark.sql.types import (
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from curbflow.functions.columns import evaluate_each_once, evaluate_once
from curbflow.functions.json_text import (
    STRING_TAG,
    has_key,
    matches_schema,
    object_fields,
    parse_object,
    tag_strings,
)
from curbflow.functions.times import parse_processing_time
from curbflow.schemas import ENRICHED


def decode_json(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse a string or UTF-8 `payload`, adding a `readable` flag and one lower-case column per field.

    Messages that match the schema are parsed once. Only the rest are parsed again, with string
    fields, to distinguish type mismatches from malformed JSON. Timestamp fields are expected as
    strings such as `2024-02-19T08:15:02.48Z`.
    """
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    typed_schema = StructType(
        [
            field if field in numeric_fields else StructField(field.name, StringType())
            for field in schema
        ]
    )
    tagged_schema = StructType(
        [StructField(STRING_TAG + field.name, StringType()) for field in numeric_fields]
    )

    json_text = col("payload")
    if isinstance(messages.schema["payload"].dataType, BinaryType):
        json_text = try_validate_utf8(json_text.cast("string"))
    parsed = (
        messages.withColumn(
            "_first", evaluate_once(parse_object(json_text, typed_schema))
        )
        .withColumn("_settled", matches_schema("_first"))
        .withColumn(
            "_second",
            evaluate_once(
                when(
                    ~col("_settled"),
                    parse_object(tag_strings(json_text), tagged_schema),
                )
            ),
        )
        .withColumn("readable", col("_settled") | matches_schema("_second"))
        .withColumn("_typed", when(col("readable"), object_fields("_first")))
        .withColumn("_tagged", object_fields("_second"))
    )
    field_columns = [_field_value(field).alias(field.name.lower()) for field in schema]
    return parsed.select(
        *messages.columns, "readable", evaluate_each_once(*field_columns)
    )


def _field_value(field: StructField) -> Column:
    field_path = f"_typed.{field.name}"
    if isinstance(field.dataType, NumericType):
        # For duplicate keys, Spark keeps the last convertible value, which may not be the last occurrence.
        last_value = f"""try_cast(btrim(_tagged.{STRING_TAG}{field.name}, '"') AS {field.dataType.simpleString()})"""
        return expr(
            f"CASE WHEN _settled OR {last_value} IS NOT NULL THEN {field_path} END"
        )
    return (
        parse_processing_time(field_path)
        if isinstance(field.dataType, TimestampType)
        else col(field_path)
    )


def decode_valid_json(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid messages, with the payload replaced by its decoded fields."""
    return decode_json(messages, schema).filter("readable").drop("readable", "payload")


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Add `readable`, `medallion`, `stamped_at`, `area` and `form` to messages from the enriched topic.

    `form` is `three_field`, `two_field` (the legacy schema without the `Area` key), or `unreadable`.
    """
    record_format = (
        when(~col("readable"), "unreadable")
        .when(col("area").isNotNull() | has_key("payload", "Area"), "three_field")
        .otherwise("two_field")
    )
    return (
        decode_json(messages, ENRICHED)
        .withColumnRenamed("timestamp", "stamped_at")
        .withColumn("form", record_format)
    )
