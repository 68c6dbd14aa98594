"""Tests for nearest-offer search on dense inputs."""

from collections import Counter

import pytest

from curbflow.definitions import load_job_sql
from curbflow.operators import regions
from curbflow.operators.nearest import find_nearest_offers
from curbflow.plans.dispatch import nearest_vacant_taxi
from tests import samples
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.reads import count_records_read_per_stage
from tests.shuffles import measure_shuffle_bytes
from tests.test_operators import (
    OFFER_SCHEMA,
    SEEKER_SCHEMA,
    generate_clustered_inputs,
    find_candidate_pairs,
)


def generate_dense_inputs(spark, num_rows: int):
    """Generate seekers and offers within a 30-minute window and about one square kilometre."""

    def generate_points(seed: int):
        return spark.range(num_rows).selectExpr(
            "id",
            f"pmod(xxhash64(id, {seed}), 1800) AS at_s",
            f"float(-73.98 + pmod(xxhash64(id, {seed}, 1), 1000) / 1e5) AS lon",
            f"float(40.75 + pmod(xxhash64(id, {seed}, 2), 1000) / 1e5) AS lat",
        )

    return (
        generate_points(0).selectExpr(
            "id AS seeker",
            "id AS seeker_owner",
            "at_s",
            "lon AS seeker_lon",
            "lat AS seeker_lat",
        ),
        generate_points(1).selectExpr(
            "id AS offer",
            "id AS owner",
            "at_s AS from_s",
            "at_s + 600 AS until_s",
            "lon",
            "lat",
        ),
    )


def test_dense_offers_are_not_reshuffled_per_tile_level(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: find_nearest_offers(*generate_dense_inputs(spark, 4000), 500, 600),
        )
        < 4000 * 200
    )


def test_nearest_offers_match_brute_force_in_oversized_regions(spark, monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 200)
    seekers, offers = generate_clustered_inputs(600)
    expected = {
        pair[0]: pair
        for pair in sorted(find_candidate_pairs(seekers, offers, 400), reverse=True)
    }
    input_dfs = spark.createDataFrame(seekers, SEEKER_SCHEMA), spark.createDataFrame(
        offers, OFFER_SCHEMA
    )
    assert sorted(
        map(tuple, find_nearest_offers(*input_dfs, 400, 100).collect())
    ) == sorted(expected.values())


def test_rides_are_not_rescanned_for_counts_or_unmatched_pickups(spark, tmp_path):
    rides = [samples.ride(n, 10 * n, medallion=f"taxi-{n % 100}") for n in range(3000)]
    data_dir = samples.write_tables(tmp_path, taxi_rides=rides)
    records_read = count_records_read_per_stage(
        spark, lambda: nearest_vacant_taxi(spark, data_dir).toArrow()
    )
    assert len(rides) < sum(records_read) < 7.5 * len(rides)


def test_region_sizes_are_computed_in_one_scan(spark, tmp_path):
    rides = [samples.ride(n, 10 * n, medallion=f"taxi-{n % 100}") for n in range(3000)]
    data_dir = samples.write_tables(tmp_path, taxi_rides=rides)
    records_read = count_records_read_per_stage(
        spark, lambda: nearest_vacant_taxi(spark, data_dir).toArrow()
    )
    assert len(rides) < sum(records_read) < 6.5 * len(rides)


def test_region_is_split_when_combined_pickups_and_vacancies_exceed_limit(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    map_regions = regions.map_regions
    monkeypatch.setattr(regions, "REGION_ROWS", 150)
    monkeypatch.setattr(
        regions,
        "map_regions",
        lambda df, *args: captured_dfs.append(df) or map_regions(df, *args),
    )
    at_dropoff = {"pickuplon": -73.97, "pickuplat": 40.76}
    rides = [
        samples.ride(n, 60, 0, medallion=f"taxi-{n}", **at_dropoff) for n in range(100)
    ]
    result = nearest_vacant_taxi(
        spark, samples.write_tables(tmp_path, taxi_rides=rides)
    )
    assert sorted(map(tuple, result.collect())) == [
        (n, int(n == 0), 0.0, 0) for n in range(100)
    ]
    assert (
        max(
            size
            for df in captured_dfs
            for _, size in df.groupBy("region").count().collect()
        )
        <= 150
    )


def test_empty_input_returns_no_pickups(spark, empty_data):
    assert nearest_vacant_taxi(spark, empty_data).collect() == []


def test_oversized_regions_return_each_pickup_once(spark, odd_data, monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 40)
    expected = run_duckdb_sql(load_job_sql(nearest_vacant_taxi), odd_data)
    assert_same_rows(nearest_vacant_taxi(spark, odd_data).toArrow(), expected)


@pytest.mark.parametrize("region_rows", [regions.REGION_ROWS, 2])
def test_preserves_pickups_with_null_or_duplicate_ids(
    spark, tmp_path, monkeypatch, region_rows
):
    monkeypatch.setattr(regions, "REGION_ROWS", region_rows)
    at_dropoff = {"pickuplon": -73.97, "pickuplat": 40.76}
    rides = [
        samples.ride(1),
        *[samples.ride(2, 610, medallion="resent", **at_dropoff)] * 2,
        samples.ride(3, 620, medallion="near", **at_dropoff),
        samples.ride(3, 630, medallion="far"),
        samples.ride(4, 640, medallion=None, **at_dropoff),
        samples.ride(5, 650, medallion="untimed", dropofftime=None, **at_dropoff),
        *[samples.ride(None, 660, medallion="unnumbered", **at_dropoff)] * 2,
    ]
    result = nearest_vacant_taxi(
        spark, samples.write_tables(tmp_path, taxi_rides=rides)
    )
    assert Counter(map(tuple, result.collect())) == {
        (1, None, None, None): 1,
        (2, 1, 0.0, 10): 2,
        (3, 1, 0.0, 20): 1,
        (3, 1, 0.0, 30): 1,
        (None, None, None, None): 2,
    }
