"""Strict parsing and round-trip formatting of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    format_string,
    lit,
    printf,
    regexp_replace,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from curbflow.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Nine significant digits are enough to round-trip any FLOAT.
_MAX_FRACTION_DIGITS = 8

# `printf` rounds half up. This factor gives the lower candidate, which is preferred if even (round half to even).
_NEXT_DOWN_FACTOR = 1 - 2**-52

# The rounding interval of a power of two extends twice as far above it as below. This factor gives
# the interval's midpoint, where there may be a shorter representation that plain rounding would miss.
_RANGE_MIDPOINT_FACTOR = 1 + 2**-26


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite. Never null."""
    return (F.abs(number) < math.inf).eqNullSafe(True)


def finite(number: ColumnOrName) -> Column:
    """Cast finite values to double and replace the rest with null, so that aggregates ignore them."""
    return when(F.abs(number) < math.inf, as_column(number).cast("double"))


def number_pattern(data_type: DataType) -> str:
    """Return the regex for a valid number of this type: plain ASCII, without padding."""
    return _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN


def parse_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a decimal number with optional padding, returning null on invalid input or overflow.

    Spark's built-in cast is more lenient: it also accepts `NaN`, `4.5f` and hexadecimal numbers.
    """
    text = as_column(text)
    number = text.try_cast(data_type)
    is_decimal = text.rlike(
        rf"^[\x00-\x20]*+{number_pattern(data_type)}[\x00-\x20]*+\z"
    )
    return when(
        (
            is_decimal
            if isinstance(data_type, IntegralType)
            else is_decimal & is_finite(number)
        ),
        number,
    )


def format_float(number: ColumnOrName) -> Column:
    """Format a FLOAT as its shortest round-trip representation, such as `27.0`, `1.5E7` or `NaN`.

    A cast is sufficient from 0.001 up to 10000000. Outside that range, Java before version 19 prints
    redundant digits, so this tries increasing precisions and picks the first result that round-trips.
    """
    number = as_column(number)

    def format_candidates(precision: Column) -> Column:
        pattern = format_string("%%.%dE", precision)
        below, nearest, above = (
            printf(pattern, number * factor)
            for factor in (_NEXT_DOWN_FACTOR, 1.0, _RANGE_MIDPOINT_FACTOR)
        )
        return array(when(below.rlike("[02468]E"), below), nearest, above)

    candidates = flatten(
        transform(sequence(lit(1), lit(_MAX_FRACTION_DIGITS)), format_candidates)
    )
    shortest = F.filter(
        candidates, lambda candidate: candidate.cast("float") == number
    )[0]
    default_text = number.cast("string")
    has_exponent = (
        (F.abs(number) < 1e-3) | (F.abs(number) >= 1e7)
    ) & default_text.contains("E")
    return when(has_exponent, regexp_replace(shortest, r"E\+?(-?)0?", "E$1")).otherwise(
        default_text
    )
