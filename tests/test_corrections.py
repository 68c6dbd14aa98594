"""Tests for the shuffle and scan cost of merging ride corrections."""

from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, to_date

from curbflow.plans import daily_loads
from curbflow.sinks.tables import Table
from curbflow.sources.tables import read_rides
from tests import samples
from tests.reads import count_records_read_per_stage
from tests.shuffles import measure_shuffle_bytes


def test_merge_shuffles_once_and_preserves_session_config(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, taxi_rides=[samples.ride(n, 60 * n) for n in range(5000)]
    )
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: read_rides(spark, data_dir).repartition("pickuptime")
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: daily_loads.merge_ride_corrections(spark, data_dir)
        )
        < 1.5 * single_shuffle_bytes
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_hot_key_is_aggregated_before_shuffle(spark, tmp_path):
    ride_df = read_rides(
        spark, samples.write_tables(tmp_path, taxi_rides=[samples.ride(1)])
    )
    version_columns = {
        "msg_offset": col("id"),
        "pickup_date": to_date("pickuptime"),
        "deliveries": lit(1),
    }
    versions_df = (
        spark.range(30_000).crossJoin(broadcast(ride_df)).withColumns(version_columns)
    )
    assert (
        measure_shuffle_bytes(spark, lambda: daily_loads.latest_deliveries(versions_df))
        < 30_000
    )
    assert daily_loads.latest_deliveries(versions_df).select(
        "msg_offset", "deliveries"
    ).collect() == [(29_999, 30_000)]


def test_single_scan_finds_affected_dates_and_hot_keys_in_new_loads(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, taxi_rides=[samples.ride(n, 60 * n) for n in range(5000)]
    )
    records_read = count_records_read_per_stage(
        spark, lambda: daily_loads.merge_ride_corrections(spark, data_dir)
    )
    assert 5000 < sum(records_read) <= 6 * 5000


def test_stored_deliveries_are_not_rescanned_for_partition_bounds(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, taxi_rides=[samples.ride(n, 60 * n) for n in range(5000)]
    )
    records_read = count_records_read_per_stage(
        spark, lambda: daily_loads.merge_ride_corrections(spark, data_dir)
    )
    assert 5000 < sum(records_read) <= 5 * 5000


def test_skewed_date_is_split_across_partitions_and_small_dates_stay_colocated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily_loads, "_MOST_TASK_ROWS", 500)
    rides = [samples.ride(n, 7200 + n if n < 3000 else 600 * n) for n in range(5000)]
    rides = read_rides(spark, samples.write_tables(tmp_path, taxi_rides=rides))
    versions_df = rides.withColumns(
        {"pickup_date": to_date("pickuptime"), "deliveries": lit(1)}
    )
    assignments = (
        daily_loads.latest_deliveries(versions_df)
        .select(spark_partition_id(), "pickup_date")
        .collect()
    )
    assert (
        len(assignments) == 5000
        and max(Counter(partition_id for partition_id, _ in assignments).values()) < 600
    )
    *small_date_partitions, skewed_date_partitions = sorted(
        Counter(day for _, day in set(assignments)).values()
    )
    assert max(small_date_partitions) <= 2 and skewed_date_partitions == 6


def test_merges_versions_with_null_key_fields_or_calendar_gap_dates(spark, tmp_path):
    edge_cases = [
        {"pickuptime": None},
        {"medallion": None},
        *({"pickuptime": f"1582-10-{day} 12:00:00"} for day in (10, 20)),
    ]
    rides = [samples.ride(n, **overrides) for n, overrides in enumerate(edge_cases * 2)]
    rides = read_rides(spark, samples.write_tables(tmp_path, taxi_rides=rides))
    versions_df = rides.withColumns(
        {"pickup_date": to_date("pickuptime"), "deliveries": lit(1)}
    )
    merged_df = daily_loads.latest_deliveries(versions_df).select(
        "msg_offset", "deliveries"
    )
    assert sorted(merged_df.collect()) == [(4, 2), (5, 2), (6, 2), (7, 2)]
    assert (
        daily_loads.latest_deliveries(versions_df.filter("msg_offset < 0")).collect()
        == []
    )


def test_hot_key_is_detected_in_new_and_previous_loads(spark, tmp_path):
    rides = [
        *map(samples.ride, range(30_000)),
        samples.ride(30_000, arrived_at=datetime(2024, 3, 20)),
    ]
    data_dir = samples.write_tables(tmp_path, taxi_rides=rides)
    for load_date, cumulative_count in (
        (date(2024, 3, 9), 30_000),
        (date(2024, 3, 20), 30_001),
    ):
        merge = partial(
            daily_loads.merge_ride_corrections,
            spark,
            data_dir,
            str(tmp_path / "job"),
            [load_date],
        )
        assert measure_shuffle_bytes(spark, merge) < 30_000
        assert merge().select("msg_offset", "deliveries").collect() == [
            (cumulative_count - 1, cumulative_count)
        ]


def test_merge_handles_duplicate_and_null_offsets_and_extreme_dates(spark, tmp_path):
    rides = [
        *[samples.ride(1)] * 2,
        samples.ride(None),
        samples.ride(2, pickuptime="1500-01-01 12:00:00"),
        samples.ride(3, pickuptime="9999-12-31 23:59:59"),
        samples.ride(4, licenseid=None),
    ]
    merged_df = daily_loads.merge_ride_corrections(
        spark, samples.write_tables(tmp_path, taxi_rides=rides)
    )
    assert sorted(merged_df.select("msg_offset", "deliveries").collect()) == [
        (1, 3),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (daily_loads.merge_ride_corrections, "current_rides"),
        (daily_loads.refresh_daily_taxi_totals, "daily_totals"),
    ],
)
def test_load_without_valid_rides_is_recorded_and_affects_no_partitions(
    spark, tmp_path, job, table
):
    data_dir = samples.write_tables(
        tmp_path, taxi_rides=[samples.ride(1, medallion=None, dropofftime="soon")]
    )
    assert job(spark, data_dir, str(tmp_path)).isEmpty()
    assert Table(spark, str(tmp_path / table), "medallion string").notes() == {
        "loads": {"2024-03-09": {"rows": 1, "days": []}}
    }
