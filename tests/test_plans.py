"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id, when

from curbflow.jobs import JOBS
from curbflow.operators import joins, loads
from curbflow.plans import daily_loads, sharing
from curbflow.schemas import RIDE
from curbflow.sources.json_messages import decode_valid_json
from curbflow.sources.tables import read_rides, read_table, table_path


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "name", ["sql_over_rides", "approx_total_quantiles", "top_areas_per_hour"]
)
def test_bounding_box_filter_is_pushed_down_and_columns_are_pruned(
    spark, small_data, name
):
    plan = get_executed_plan(JOBS[name](spark, small_data))
    (scan,) = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    assert scan[0].count("GreaterThan") >= 2 and scan[0].count("LessThan") >= 2
    assert scan[1].count(":") == 3


@pytest.mark.parametrize(
    "name", ["locate_ride_ends", "format_ride_text", "type_string_records"]
)
def test_map_only_jobs_scan_once_without_shuffle_or_python_udfs(
    spark, small_data, name
):
    plan = get_executed_plan(JOBS[name](spark, small_data))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_filters_do_not_duplicate_json_parsing(spark, small_data):
    rides = decode_valid_json(read_table(spark, small_data, "raw_messages"), RIDE)
    filtered = rides.filter("total > 0 AND medallion IS NOT NULL")
    assert (
        get_executed_plan(filtered).count("from_json")
        == get_executed_plan(rides).count("from_json")
        == 2
    )


@pytest.mark.parametrize(
    "name", ["route_fare_outliers", "shareable_rides", "driver_taxi_pools"]
)
def test_hot_key_join_is_split_across_partitions_without_aqe(
    spark, odd_data, tmp_path, settings, monkeypatch, name
):
    hot_df = (
        read_rides(spark, odd_data)
        .limit(1)
        .selectExpr("*", "explode(sequence(1L, 30000L)) AS id")
        .repartition(8)
    )
    overrides = {
        "msg_offset": hot_df.id + 10**15,
        "licenseid": when(hot_df.id == 1, "partner").otherwise(hot_df.licenseid),
    }
    if name == "driver_taxi_pools":
        overrides["licenseid"] = hot_df.id.cast("string")
    skewed_df = read_rides(spark, odd_data).union(
        hot_df.withColumns(overrides).drop("id")
    )
    skewed_df.write.parquet(table_path(str(tmp_path), "taxi_rides"))
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    result = JOBS[name](spark, str(tmp_path))
    partition_sizes = [
        row["count"] for row in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) > 30000 and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_hot_bucket_of_shareable_rides_is_distributed_across_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    departures = spark.range(30_000).selectExpr(
        "id % 8 + 250 * (id div 8 % 8) AS pickup_cell",
        "id div 64 % 8 + 250 * (id div 512 % 8) AS dropoff_cell",
        "1000 + id div 4096 AS pickup_s",
        "0L AS hour_s",
    )
    pairs = sharing._join_nearby_departures(
        departures.filter("pickup_s = 1000"), departures
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 7 and max(partition_sizes) < sum(partition_sizes) / 3


def test_incremental_refresh_pushes_down_arrival_time_filter(
    spark, odd_data, tmp_path, monkeypatch
):
    daily_loads.refresh_daily_taxi_totals(
        spark, odd_data, str(tmp_path), [date(2024, 3, 10), date(2024, 3, 11)]
    )
    plans, original_sizes = [], loads._sizes
    monkeypatch.setattr(
        loads,
        "_sizes",
        lambda df: plans.append(get_executed_plan(df)) or original_sizes(df),
    )
    monkeypatch.setattr(
        loads.IncrementalTable,
        "apply",
        lambda table, pending, df: plans.append(get_executed_plan(df)),
    )
    daily_loads.refresh_daily_taxi_totals(spark, odd_data, str(tmp_path))
    assert [
        bool(re.search(r"PushedFilters: \[.*LessThan\w*\(arrived_at", plan))
        for plan in plans
    ] == [True, True]
