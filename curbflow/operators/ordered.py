"""Skew-tolerant ordered window functions.

A standard window sends each group to a single task, which does not scale for a hot key such as the
factory-default medallion, or for a global ordering of rides. `OrderedGroups` splits each large group
into contiguous ranges of similar size (numbered by `_stretch`), evaluates the window within each range,
and combines the result with partial aggregates of the other ranges. Split points are sampled, but they
only affect load balancing: every row is processed, and results are exact for any choice of split points.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from curbflow.functions.columns import ColumnOrName, evaluate_once
from curbflow.operators.joins import join_null_safe

STRETCHES_PER_TASK = 4
SAMPLES_PER_STRETCH = 25

# Caps the size of the sample and the broadcast aggregates, regardless of data or cluster size.
MAX_SPLIT_POINTS = 16384


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per range and then merged.

    `summarise` reduces a range to a partial aggregate, given the rows' sort keys. `window` runs over the
    rows of a range and again over the partial aggregates of a group. `combine` merges the two results.
    """

    value: ColumnOrName
    summarise: Callable[[ColumnOrName, Column], Column]
    window: Callable[[ColumnOrName, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Sum `value` over the preceding rows in the group; the first row gets 0."""
    return WindowMeasure(
        value,
        summarise=lambda column, _: F.sum(column),
        window=lambda column, window: zeroifnull(
            F.sum(column).over(_preceding_frame(window))
        ),
        combine=lambda local, cross_range: local + zeroifnull(cross_range),
    )


def count_before() -> WindowMeasure:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Take the maximum of `value` over the preceding rows in the group."""
    return WindowMeasure(
        value,
        summarise=lambda column, _: F.max(column),
        window=lambda column, window: F.max(column).over(_preceding_frame(window)),
        combine=greatest,
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum `value` over all rows in the group."""
    return WindowMeasure(
        value,
        summarise=lambda column, _: F.sum(column),
        window=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        combine=lambda local, cross_range: coalesce(cross_range, local),
    )


def group_first(value: ColumnOrName) -> WindowMeasure:
    """Take `value` from the first row in the group. Wrap a nullable value in a struct."""
    return WindowMeasure(
        value,
        summarise=min_by,
        window=lambda column, window: first(column).over(window),
        combine=lambda local, cross_range: coalesce(cross_range, local),
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Take `value` from the previous row. Wrap a nullable value in a struct."""
    return WindowMeasure(
        value, max_by, lambda column, window: lag(column).over(window), coalesce
    )


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Take `value` from the next row. Wrap a nullable value in a struct."""
    return WindowMeasure(
        value, min_by, lambda column, window: lead(column).over(window), coalesce
    )


class OrderedGroups:
    """Evaluates window measures over `rows`, grouped by `keys` and sorted by `order`.

    The order columns must be numeric and non-null. Rows that tie on all of them stay in the same range,
    so end `order` with a unique column, or pass columns of any type as `tie_break`.

    The constructor eagerly counts and samples `rows`, which should be materialized or cached. Pass row-wise
    transformations as `prepare` so that this step runs them on the sample only. If already known, pass `sizes`
    (the keys with their approximate `count` in `rows`) to skip the count and sample only the large groups.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        tie_break: Sequence[str] = (),
        sizes: DataFrame | None = None,
    ):
        self.rows = prepare(rows)
        self.keys = list(keys)
        self.order = [*order, *tie_break]
        group_hash = xxhash64(*keys) if keys else lit(0)
        total, may_be_large = (
            (rows.count(), lit(True))
            if sizes is None
            else _find_large_groups(sizes, keys)
        )
        sampled_keys = prepare(_sample_rows(rows.filter(may_be_large), total)).select(
            group_hash.alias("_group"), *order
        )
        self.cuts = _choose_split_points(sampled_keys.collect())
        self._is_cut = may_be_large & group_hash.isin(
            sorted({point["_group"] for point in self.cuts})
        )
        self._position = struct(group_hash.alias("_group"), *order)
        # One JSON literal, which Spark constant-folds into an array, is much faster to build than a literal per value.
        split_points_json = json.dumps([point.asDict() for point in self.cuts])
        self._cut_array = from_json(
            lit(split_points_json), f"array<{sampled_keys.schema.simpleString()}>"
        )

    def annotate(
        self, rows: DataFrame | None = None, **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure to `self.rows`, or to other `rows` with the same key and order columns."""
        rows = self.rows if rows is None else rows
        range_keys = [*self.keys, "_stretch"]
        local_window = Window.partitionBy(*range_keys).orderBy(*self.order)
        ranged_rows = self._with_stretch(rows)
        annotated = ranged_rows.withColumns(
            {name: m.window(m.value, local_window) for name, m in measures.items()}
        )
        if self.cuts:
            cross_range_values = broadcast(self._surroundings(ranged_rows, measures))
            annotated = join_null_safe(
                annotated, cross_range_values, range_keys, "left"
            ).withColumns(
                {
                    name: m.combine(col(name), col(f"_outside_{name}"))
                    for name, m in measures.items()
                }
            )
        return annotated.select(*rows.columns, *measures)

    def _with_stretch(self, rows: DataFrame) -> DataFrame:
        """Assign range ids by binary search, counting the split points at or before each row of a large group.

        Uses a fold because Catalyst would inline one projection per step into an exponentially large expression.
        """

        def advance(acc: Column, step: Column) -> Column:
            can_advance = get(self._cut_array, acc + step - 1) <= col("_position")
            return when(can_advance, acc + step).otherwise(acc)

        if not self.cuts:
            return rows.withColumn("_stretch", lit(0))
        steps = lit([2**bit for bit in reversed(range(len(self.cuts).bit_length()))])
        rows = rows.withColumn(
            "_position", evaluate_once(when(self._is_cut, self._position))
        )
        range_id = when(
            col("_position").isNotNull(), aggregate(steps, lit(0), advance)
        ).otherwise(0)
        return rows.withColumn("_stretch", range_id).drop("_position")

    def _surroundings(
        self, ranged_rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Evaluate each measure over a group's per-range aggregates. Returns at most two rows per split point."""
        cross_range_window = Window.partitionBy(*self.keys).orderBy("_stretch")
        return (
            ranged_rows.filter(self._is_cut)
            .groupBy(*self.keys, "_stretch")
            .agg(
                *(
                    m.summarise(m.value, struct(*self.order)).alias(name)
                    for name, m in measures.items()
                )
            )
            .withColumns(
                {
                    f"_outside_{name}": m.window(name, cross_range_window)
                    for name, m in measures.items()
                }
            )
            .drop(*measures)
        )


def _target_range_count(rows: DataFrame) -> int:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(STRETCHES_PER_TASK * num_partitions, MAX_SPLIT_POINTS)


def _find_large_groups(sizes: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Return the total row count and a Parquet pushdown predicate that keeps every group larger than one range."""
    num_ranges = _target_range_count(sizes)
    observation = Observation()
    largest = (
        sizes.observe(observation, F.sum("count").alias("total"))
        .orderBy(desc("count"))
        .take(num_ranges)
    )
    total = observation.get["total"] if largest else 0
    may_be_large = lit(True)
    for key in keys:
        values = [
            group[key] for group in largest if group["count"] * num_ranges > total
        ]
        may_be_large &= col(key).isin(values) | (
            col(key).isNull() & lit(None in values)
        )
    return total, may_be_large


def _sample_rows(rows: DataFrame, total: int) -> DataFrame:
    sample_size = _target_range_count(rows) * SAMPLES_PER_STRETCH
    return rows.sample(fraction=min(1.0, sample_size / max(total, 1)), seed=0)


def _choose_split_points(sampled_keys: list[Row]) -> list[Row]:
    """Return sorted split points for every group larger than the target range size."""
    groups = defaultdict(list)
    for sort_key in sampled_keys:
        groups[sort_key["_group"]].append(sort_key)
    step = SAMPLES_PER_STRETCH
    return sorted(
        {point for samples in groups.values() for point in sorted(samples)[step::step]}
    )
