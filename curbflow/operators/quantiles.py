"""Exact quantiles per group, without holding any group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curbflow.functions.columns import ColumnOrName
from curbflow.operators.ordered import OrderedGroups, group_sum, sum_before
from curbflow.scratch import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values with their `count`, ranked for `percentile`."""
    return rank_histogram(
        materialize(df.groupBy(*keys, value_col).count()), keys, value_col, "count"
    )


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight: ColumnOrName
) -> DataFrame:
    """Prepare a materialized histogram of weighted values for `percentile`.

    Adds `weight_below`, the cumulative weight of the group's smaller values, and the total `group_weight`.
    """
    groups = OrderedGroups(histogram, keys, [value_col])
    return groups.annotate(
        weight_below=sum_before(weight), group_weight=group_sum(weight)
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ranked values to the nearest-rank percentile, at 1-based position ceil(n * percent / 100)."""
    return F.max(
        when(col("weight_below") * 100 < col("group_weight") * percent, col(value_col))
    )
