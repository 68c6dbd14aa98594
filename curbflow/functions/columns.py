"""Small additions to Spark's column API."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    call_function,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def int_divide(number: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", as_column(number), lit(divisor))


def floor_to_multiple(number: ColumnOrName, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of `step`."""
    number = as_column(number)
    return number - pmod(number, lit(step))


def overlapping_slots(start: ColumnOrName, end: ColumnOrName, step: int) -> Column:
    """Return an array with the start of every slot of length `step` that overlaps the inclusive range."""
    return sequence(floor_to_multiple(start, step), end, lit(step).cast("bigint"))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, which would parse a message
    once per condition. Wrapping it in a generator stops Catalyst from pushing the filter down.
    """
    return explode(array(expr))


def evaluate_each_once(*named_columns: Column) -> Column:
    """Like `evaluate_once`, for several named columns in one `select`."""
    return inline(array(struct(*named_columns)))


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def require(condition: Column, message: Column) -> Column:
    """Return a predicate that keeps every row, but fails the job with `message` if `condition` is false or null."""
    return assert_true(condition, message).isNull()


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
