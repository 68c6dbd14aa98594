"""Incrementally maintained tables built from daily loads.

Given the same `folder`, each job resumes from its previous run: loads already applied are skipped unless
they contain new rows, and the result is independent of load order.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from curbflow.functions.columns import int_divide
from curbflow.functions.numbers import finite
from curbflow.functions.times import is_valid_time, utc_date
from curbflow.operators.joins import ROWS_PER_SALT
from curbflow.operators.loads import (
    IncrementalTable,
    Sizes,
    count_bucket_sizes,
    filter_by_loads,
)
from curbflow.operators.rides import timed
from curbflow.schemas import RIDE, RIDE_COLUMNS, column_ddl
from curbflow.scratch import resolve_job_folder
from curbflow.sinks.tables import Table
from curbflow.sources.tables import TABLE_SCHEMAS, read_rides, sortable_splits

CURRENT_RIDES_SCHEMA = (
    f"msg_offset bigint, {column_ddl(RIDE)}, deliveries bigint, pickup_date date"
)
DAILY_TOTALS_SCHEMA = "medallion string, dropoff_date date, rides bigint, sum_total double, loads int, last_load date"

_RIDE_KEY = ["pickup_date", "licenseid", "medallion", "pickuptime"]
_KEY_BUCKETS = 4096

# Rows per task: enough to avoid small files, but few enough to sort in a few dozen megabytes.
_LEAST_TASK_ROWS = 10_000
_MOST_TASK_ROWS = 150_000


def latest_deliveries(versions: DataFrame, sizes: Sizes | None = None) -> DataFrame:
    """Deduplicate rides, keeping the version with the highest offset and summing `deliveries` across versions.

    Nearly every ride has a single version, so rows are shuffled without pre-aggregation into narrow date ranges
    that can be written directly. Only skewed key buckets are pre-aggregated, so a hot key cannot overload a task.
    Pass `sizes`, the row counts per date and per key bucket, if they are already known.
    """
    bucket = _key_bucket()
    sizes = (
        count_bucket_sizes(versions, bucket, "pickup_date") if sizes is None else sizes
    )
    skew_threshold = 2 * sum(sizes.buckets.values()) / _KEY_BUCKETS + ROWS_PER_SALT
    if skewed_buckets := [
        bucket_id for bucket_id, size in sizes.buckets.items() if size > skew_threshold
    ]:
        merged = _merged(versions.filter(bucket.isin(skewed_buckets)))
        versions = (
            versions.filter(~bucket.isin(skewed_buckets))
            .select(merged.columns)
            .union(merged)
        )
    return _merged(_repartition_by_date(versions, sizes.days), "_task")


def _repartition_by_date(
    versions: DataFrame, sizes: Mapping[date | None, int]
) -> DataFrame:
    """Repartition into evenly sized partitions spanning few dates each, adding the partition ID as `_task`.

    A row's position is the cumulative row count of earlier dates plus its key hash modulo its date's row count.
    `repartitionByRange` would need an extra scan to find equivalent boundaries.
    """
    total_rows = max(sum(sizes.values()), 1)
    days = sorted(filter(None, sizes))
    rows_per_core = ceil(
        total_rows / versions.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(rows_per_core, _LEAST_TASK_ROWS), _MOST_TASK_ROWS)

    def lookup_by_date(values: Iterable[int]) -> Column:
        entries = ", ".join(
            f"DATE'{day}', {value}L" for day, value in zip(days, values)
        )
        return expr(f"map({entries})").cast("map<date, bigint>")[col("pickup_date")]

    counts = [sizes[day] for day in days]
    position = lookup_by_date(accumulate(counts, initial=0)) + pmod(
        xxhash64(*_RIDE_KEY), lookup_by_date(counts)
    )
    versions = versions.withColumn(
        "_task", zeroifnull(int_divide(position, rows_per_task)).cast("int")
    )
    return versions.repartitionById(ceil(total_rows / rows_per_task), "_task")


def _key_bucket() -> Column:
    return pmod(xxhash64(*_RIDE_KEY), lit(_KEY_BUCKETS))


def _merged(versions: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each ride's versions. Pass the input's existing `partition_cols` to avoid another shuffle."""
    latest = F.max(
        struct("msg_offset", *(name for name in RIDE_COLUMNS if name not in _RIDE_KEY))
    )
    by_ride = versions.groupBy(*_RIDE_KEY, *partition_cols)
    merged = by_ride.agg(
        latest.alias("latest"), F.sum("deliveries").alias("deliveries")
    )
    return merged.select(*_RIDE_KEY, "latest.*", "deliveries")


def aggregate_totals_per_load(deliveries: DataFrame) -> DataFrame:
    """Aggregate ride counts and revenue by load, taxi and drop-off date."""
    return (
        timed(deliveries, "dropoff")
        .groupBy("load_date", "medallion", utc_date("dropoff_s").alias("dropoff_date"))
        .agg(count("*").alias("rides"), F.sum(finite("total")).alias("sum_total"))
        .withColumns({"loads": lit(1), "last_load": col("load_date")})
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals from different loads by taxi and drop-off date."""
    return totals.groupBy("medallion", "dropoff_date").agg(
        F.sum("rides").alias("rides"),
        F.sum("sum_total").alias("sum_total"),
        F.sum("loads").cast("int").alias("loads"),
        F.max("last_load").alias("last_load"),
    )


def merge_ride_corrections(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert the latest version of each ride into the `current_rides` table.

    Rides are keyed by taxi, driver and pick-up time; records missing any of these go to `quarantine`.
    All versions of a ride share a pick-up date, so a load only needs to read the dates it contains.
    """
    folder = resolve_job_folder(spark, folder)
    path = f"{folder}/current_rides"
    table = IncrementalTable(
        spark,
        path,
        CURRENT_RIDES_SCHEMA,
        "pickup_date",
        latest_deliveries,
        in_time_order=True,
        bucket=_key_bucket(),
    )
    quarantine = Table(
        spark,
        f"{folder}/quarantine",
        f"{TABLE_SCHEMAS['taxi_rides']}, load_date date",
        by_day="load_date",
    )

    rides = read_rides(spark, data_dir)
    pending = table.pending_loads(rides, loads)
    deliveries = filter_by_loads(rides, pending)
    has_ids = col("medallion").isNotNull() & col("licenseid").isNotNull()
    quarantine.replace(deliveries.filter(~(has_ids & is_valid_time("pickuptime"))))

    valid_rides = timed(deliveries.filter(has_ids), "pickup")
    with sortable_splits(spark):
        table.apply(
            pending,
            valid_rides.withColumns(
                {"pickup_date": utc_date("pickup_s"), "deliveries": lit(1)}
            ),
        )
    return table.read().drop("pickup_date")


def refresh_daily_taxi_totals(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: Sequence[date] | None = None,
) -> DataFrame:
    """Update `daily_totals` with ride counts and revenue per taxi and day; late-arriving rides restate their day."""
    path = f"{resolve_job_folder(spark, folder)}/daily_totals"
    table = IncrementalTable(
        spark, path, DAILY_TOTALS_SCHEMA, "dropoff_date", add_totals
    )
    rides = read_rides(spark, data_dir)
    pending = table.pending_loads(rides, loads)
    table.apply(pending, aggregate_totals_per_load(filter_by_loads(rides, pending)))
    return table.read()
