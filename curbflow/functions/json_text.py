"""Strict JSON parsing and validation.

Spark's JSON functions accept single quotes and `NaN`, ignore trailing content after the first value, and
do not distinguish `"4.5"` from `4.5` when reading it as a string. These expressions handle those cases.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from curbflow.functions.columns import ColumnOrName, as_column

STRING_TAG = "s"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# To detect trailing content, a message is parsed in an array, followed by a sentinel with this key. The parser
# reaches the sentinel only if nothing trails the message. The key is random per run, so producers cannot forge it.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_SENTINEL_FIELD = StructField(_SENTINEL_KEY, BooleanType())
_SENTINEL_ELEMENT = f',{{"{_SENTINEL_KEY}":true}}]'


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a message once for use by both `object_fields` and `matches_schema`."""
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(_SENTINEL_ELEMENT + "}"))
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(StructType([*schema, _SENTINEL_FIELD])))
        .add("fault", StringType())
    )
    return from_json(
        wrapped,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )


def object_fields(parsed: ColumnOrName) -> Column:
    """Return a struct of the fields that `parse_object` parsed successfully."""
    return get(as_column(parsed)[_SENTINEL_KEY], 0)


def matches_schema(parsed: ColumnOrName) -> Column:
    """Check whether `parse_object` found exactly one JSON object, with field types matching the schema. Never null."""
    parsed = as_column(parsed)
    return (
        parsed["fault"].isNull()
        & object_fields(parsed).isNotNull()
        & _has_sentinel_after_first(parsed[_SENTINEL_KEY])
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is a single JSON object with no trailing content. Never null."""
    text = as_column(text)
    wrapped = concat(lit("["), text, lit(_SENTINEL_ELEMENT))
    elements = from_json(
        wrapped, ArrayType(StructType([_SENTINEL_FIELD])), _STRICT_JSON_OPTIONS
    )
    return (
        text.isNotNull()
        & text.rlike(r"^[ \t\r\n]*+\{")
        & _has_sentinel_after_first(elements)
    )


def _has_sentinel_after_first(elements: Column) -> Column:
    return elements[_SENTINEL_KEY].eqNullSafe(lit([None, True]))


def has_key(text: ColumnOrName, key: str) -> Column:
    """Check whether a JSON object has the top-level key, even if its value is null."""
    return array_contains(json_object_keys(text), key)


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string, including keys, with `STRING_TAG` so that strings can be identified after parsing."""
    return regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{STRING_TAG}$1')


def object_entries(text: ColumnOrName) -> Column:
    """Return a JSON object's top-level entries as an array of (`key`, `value`) strings, preserving order and duplicates."""
    return map_entries(from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS))


def json_type_of(tagged_value: ColumnOrName) -> Column:
    """Return the JSON type of a value extracted from the output of `tag_strings`."""
    first_char = substring(tagged_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
