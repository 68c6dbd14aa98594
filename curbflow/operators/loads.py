"""Incremental table updates from daily loads. A load is all the data that arrived on one UTC date."""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from datetime import date
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_seconds

from curbflow.functions.times import utc_date
from curbflow.sinks.tables import Table


def arrival_date() -> Column:
    """Return a delivery's load date, the UTC date of `arrived_at`."""
    return utc_date(unix_seconds("arrived_at"))


def arrival_date_filter(dates: Collection[date]) -> Column:
    """Build a predicate for the given load dates, using `arrived_at` ranges to enable file skipping."""
    consecutive_groups = groupby(
        enumerate(sorted(set(dates))), lambda pair: pair[1].toordinal() - pair[0]
    )
    runs = [[day for _, day in run] for _, run in consecutive_groups]
    predicates = (
        f"arrived_at >= TIMESTAMP'{run[0]}T00:00:00Z' AND arrived_at <= TIMESTAMP'{run[-1]}T23:59:59.999999Z'"
        for run in runs
    )
    return expr(" OR ".join(predicates) or "false")


class Sizes(NamedTuple):
    """Row counts per day and per bucket."""

    days: Counter
    buckets: Counter

    def plus(self, other: "Sizes") -> "Sizes":
        return Sizes(self.days + other.days, self.buckets + other.buckets)


class IncrementalTable:
    """A table partitioned by the DATE column `by_day` and built by applying `merge` to per-load contributions.

    Contributions are stored per load, and the table records each load's row count. A load that is new or has
    grown is read in full and overwrites its contribution, and only the affected days are merged again.
    Set `in_time_order` if both the contributions and the merged rows are time-ordered, to skip a shuffle on write.
    If `bucket`, an expression of bounded cardinality, is given, `merge` also receives the `Sizes` of its input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_day: str,
        merge: Callable[..., DataFrame],
        in_time_order: bool = False,
        bucket: Column | None = None,
    ):
        self.bucket = bucket
        self.table = Table(spark, path, schema, by_day, in_time_order=in_time_order)
        self.merge = merge
        self.contributions = Table(
            spark,
            f"{path}_by_load",
            f"{schema}, load_date date",
            "load_date",
            by_day,
            in_time_order=in_time_order,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def applied_loads(self) -> dict[date, int]:
        """Return the row count of each merged load, in the order the loads were first applied."""
        return {
            date.fromisoformat(day): load["rows"]
            for day, load in self._record().items()
        }

    def pending_loads(
        self, deliveries: DataFrame, loads: Collection[date] | None = None
    ) -> dict[date, int]:
        """Return the row count of each load that is new or has grown, optionally restricted to `loads`.

        By default, loads before the latest applied one are scanned only if file row counts show that they changed.
        """
        applied = self.applied_loads()
        if loads is not None:
            row_counts = _sizes(deliveries.filter(arrival_date_filter(loads)))
        else:
            older_loads = sorted(applied)[:-1]
            row_counts = _sizes(deliveries.filter(~arrival_date_filter(older_loads)))
            if older_loads and deliveries.count() != sum(row_counts.values()) + sum(
                map(applied.get, older_loads)
            ):
                row_counts = _sizes(deliveries)
        return {
            day: count
            for day, count in sorted(row_counts.items())
            if count > applied.get(day, 0)
        }

    def apply(self, pending: dict[date, int], contributions: DataFrame) -> None:
        """Merge the pending loads' contributions, which must have a `load_date`. Safe to retry after a failure."""
        if not pending:
            return
        by_day = self.table.by_day
        self.contributions.replace(contributions, days=pending)
        days_by_load, sizes = self._days_and_sizes(self.contributions.read(pending))
        affected_days = {str(day) for days in days_by_load.values() for day in days}
        manifest = self._record() | {
            str(load): {
                "rows": count,
                "days": sorted(map(str, days_by_load.get(load, []))),
            }
            for load, count in pending.items()
        }
        affected_loads = [
            date.fromisoformat(day)
            for day, load in manifest.items()
            if affected_days.intersection(load["days"])
        ]
        merge_input = self.contributions.read(affected_loads).filter(
            col(by_day).isin([*map(date.fromisoformat, affected_days)])
        )
        if self.bucket is None:
            merged = self.merge(merge_input)
        else:
            existing = merge_input.filter(
                col("load_date").isin(
                    [load for load in affected_loads if load not in pending]
                )
            )
            merged = self.merge(
                merge_input,
                sizes.plus(count_bucket_sizes(existing, self.bucket, by_day)),
            )
        self.table.replace(merged, loads=manifest)

    def _days_and_sizes(
        self, contributions: DataFrame
    ) -> tuple[dict[date, list[date]], Sizes]:
        """Compute the days affected by each load and the row counts per day and bucket, in a single pass."""
        grouping_sets = [["load_date", self.table.by_day], ["_bucket"]]
        rows = contributions.withColumn(
            "_bucket", lit(0) if self.bucket is None else self.bucket
        )
        days_by_load = defaultdict(list)
        sizes = Sizes(Counter(), Counter())
        for load, day, bucket, count in (
            rows.groupingSets(grouping_sets, *chain(*grouping_sets)).count().collect()
        ):
            if load is None:
                sizes.buckets[bucket] = count
            elif day is not None:
                days_by_load[load].append(day)
                sizes.days[day] += count
        return days_by_load, sizes

    def _record(self) -> dict[str, dict]:
        return self.table.notes().get("loads", {})


def filter_by_loads(deliveries: DataFrame, loads: Collection[date]) -> DataFrame:
    """Filter deliveries to the given loads and add their `load_date`."""
    return deliveries.filter(arrival_date_filter(loads)).withColumn(
        "load_date", arrival_date()
    )


def count_bucket_sizes(rows: DataFrame, bucket: Column, by_day: str) -> Sizes:
    """Count rows per day and per bucket in a single pass. `bucket` must never be null."""
    counts = (
        rows.withColumn("_bucket", bucket)
        .groupingSets([[by_day], ["_bucket"]], by_day, "_bucket")
        .count()
    )
    sizes = Sizes(Counter(), Counter())
    for day, bucket_id, count in counts.collect():
        if bucket_id is None:
            sizes.days[day] = count
        else:
            sizes.buckets[bucket_id] = count
    return sizes


def _sizes(deliveries: DataFrame) -> dict[date, int]:
    return dict(deliveries.groupBy(arrival_date()).count().collect())
