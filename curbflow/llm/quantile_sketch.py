"""Mergeable quantile sketch stored as DataFrame rows of counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019) for non-negative values. Sketches merge by summing their
counts, so results are independent of partitioning and merge order, hot keys are pre-aggregated within
each task, and sketches from separate loads can be stored and merged later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01

# Smaller values are treated as zero, which keeps a sketch under 1,500 buckets for values up to one billion.
MIN_INDEXABLE_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of each group's non-null values, returning the key columns, `bucket` and `count`."""
    bucket = ceil(
        log(
            _BUCKET_GROWTH_FACTOR,
            greatest(col(value_col) / MIN_INDEXABLE_VALUE, lit(1.0)),
        )
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def bucket_value() -> Column:
    """Return the representative value of a row's `bucket`."""
    estimate = (
        MIN_INDEXABLE_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
        * 2
        / (_BUCKET_GROWTH_FACTOR + 1)
    )
    return when(col("bucket") > 0, estimate).otherwise(0.0)


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's total `count` and, for each named quantile q, the smallest value with CDF >= q."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = bucket_value()
    quantile_cols = (
        F.min(when(col("reached") >= q, value)).alias(name)
        for name, q in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
