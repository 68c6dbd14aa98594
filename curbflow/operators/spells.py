"""Gap-based sessionization of time intervals, such as merging rides into shifts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curbflow.functions.columns import floor_to_multiple


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: int,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's `start` to `end` intervals into sessions, aggregating the `sums` and `maxima` columns.

    An interval opens a new session if it starts at least `gap` after all earlier ones have ended. Merging
    existing sessions with new intervals gives the same result as merging all intervals at once.

    Intervals that start in the same slot of length `gap` always share a session. They are pre-aggregated before
    the shuffle, so the window sees at most one row per key and slot, even for hot keys.
    """
    aggregates = [
        F.min("start").alias("start"),
        *(F.max(name).alias(name) for name in ("end", *maxima)),
        *(F.sum(name).alias(name) for name in sums),
    ]
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        col("_reached").isNull() | (col("start") - col("_reached") >= gap), col("start")
    )
    return (
        intervals.groupBy(*keys, floor_to_multiple("start", gap).alias("_slot"))
        .agg(*aggregates)
        .withColumn("_reached", previous_max_end)
        .withColumn("_spell", F.max(session_start).over(window))
        .groupBy(*keys, "_spell")
        .agg(*aggregates)
        .drop("_spell")
    )
