"""Check that approximate results stay within their documented error bounds."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from curbflow.plans import estimates
from curbflow.plans.dashboards import dashboard_ride_sample
from curbflow.sources.tables import read_rides, table_path
from tests import samples
from tests.comparing import assert_same_rows, load_reference_rides


@pytest.fixture(scope="module")
def varied_data(spark, odd_data, tmp_path_factory) -> str:
    """Write rides with enough distinct IDs, totals and routes to force every sketch to approximate."""
    output_dir = str(tmp_path_factory.mktemp("varied"))
    overrides = {
        "msg_offset": "id",
        "medallion": "string(id % 90001)",
        "licenseid": "string(id div 3)",
        "dropofftime": "concat('2024-03-1', id % 9, ' 10:00:00')",
        "pickuplon": "-74 + if(id % 3 = 0, floor(-log(rand(1)) * 20), pmod(hash(id), 200)) * 0.0014",
        "pickuplat": "40.6006 + if(id % 3 = 0, 0, pmod(hash(id, 1), 300)) * 0.00125",
        "dropofflat": "40.76 + id % 2 * 0.01",
        "total": "exp(randn(2))",
    }
    rides_df = (
        read_rides(spark, odd_data)
        .limit(1)
        .selectExpr("*", "explode(sequence(1L, 240000L)) AS id")
    )
    columns = [
        f"CAST({overrides.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in rides_df.drop("id").dtypes
    ]
    rides_df.selectExpr(*columns).repartition(6).write.parquet(
        table_path(output_dir, "taxi_rides")
    )
    return output_dir


@pytest.fixture(params=["medium_data", "odd_data", "varied_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def test_distinct_taxis_and_drivers_per_area_are_within_tolerance(spark, data_dir):
    by_cell = load_reference_rides(data_dir, "dropoff_cell IS NOT NULL").groupby(
        "dropoff_cell"
    )
    taxis = by_cell.medallion.nunique()
    drivers = by_cell.licenseid.nunique()
    result = estimates.approx_taxis_per_area(spark, data_dir).collect()
    assert {row.cell: row.rides for row in result} == by_cell.size().to_dict()
    assert all(
        is_close(row.taxis, taxis[row.cell])
        and is_close(row.drivers, drivers[row.cell])
        for row in result
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(
    spark, varied_data, tmp_path
):
    rides_df = read_rides(spark, varied_data)
    rides_df.union(rides_df.filter("total > 1")).repartition(3, "total").write.parquet(
        table_path(str(tmp_path), "taxi_rides")
    )
    baseline_df, result_df = (
        estimates.approx_taxis_per_area(spark, input_dir)
        for input_dir in (varied_data, str(tmp_path))
    )
    assert_same_rows(
        baseline_df.drop("rides").toArrow(), result_df.drop("rides").toArrow()
    )


def test_total_quantiles_are_within_rank_tolerance(spark, data_dir):
    reference = load_reference_rides(
        data_dir, "pickup_cell IS NOT NULL AND finite_total IS NOT NULL"
    ).sort_values("total")
    all_totals = reference.total.to_numpy()
    indices_by_cell = reference.groupby("pickup_cell").indices
    result = estimates.approx_total_quantiles(spark, data_dir).collect()
    assert {row.cell: row.rides for row in result} == {
        cell: len(indices) for cell, indices in indices_by_cell.items()
    }
    for cell, count, *approx_quantiles in result:
        totals = all_totals[indices_by_cell[cell]]
        tolerance = 0.005 * count + 1
        assert approx_quantiles == sorted(approx_quantiles)
        for quantile, value in zip((0.5, 0.9, 0.99), approx_quantiles):
            min_rank = np.searchsorted(totals, value) + 1
            max_rank = np.searchsorted(totals, value, "right")
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitter_routes_are_within_tolerance(spark, data_dir):
    reference = load_reference_rides(data_dir, "pickup_cell + dropoff_cell IS NOT NULL")
    counts = reference.groupby(["pickup_cell", "dropoff_cell"]).size()
    result = estimates.approx_heavy_routes(spark, data_dir).collect()
    approx_counts = {(row.pickup_cell, row.dropoff_cell): row.rides for row in result}
    assert len(approx_counts) == len(result) and {row.all_rides for row in result} == {
        len(reference)
    }
    required, allowed = (
        set(counts[counts >= fraction * len(reference)].index)
        for fraction in (0.001, 0.0005)
    )
    assert required <= set(approx_counts) <= allowed
    assert all(
        abs(estimate - counts[route]) <= 0.0005 * len(reference)
        for route, estimate in approx_counts.items()
    )


def test_rolling_driver_counts_are_within_tolerance(spark, data_dir):
    reference = load_reference_rides(
        data_dir, "licenseid IS NOT NULL AND dropoff_at IS NOT NULL"
    )
    days = reference.dropoff_at.dt.date
    result = estimates.approx_rolling_drivers(spark, data_dir).collect()
    assert {
        row.dropoff_date: row.rides for row in result
    } == days.value_counts().to_dict()
    for day, _, drivers, drivers_7d in result:
        assert is_close(drivers, reference.licenseid[days == day].nunique())
        assert is_close(
            drivers_7d,
            reference.licenseid[days.between(day - timedelta(6), day)].nunique(),
        )


def test_stored_sketches_update_incrementally_and_are_queried_without_source_rides(
    spark, varied_data, tmp_path
):
    rides_df = read_rides(spark, varied_data)
    rides_df = rides_df.withColumn(
        "arrived_at",
        expr("timestamp(if(total < 1, '2024-04-01 12:00', '2024-04-02 12:00'))"),
    )
    for load_dates in ([date(2024, 4, 2)], None, None):
        estimates.DailyDriverSketches(spark, str(tmp_path)).add(rides_df, load_dates)
    sketches = estimates.DailyDriverSketches(spark, str(tmp_path))
    assert sum(row.rides for row in sketches.rolling().collect()) == 240000
    assert is_close(sketches.between(date(2024, 3, 1), date(2024, 3, 31)), 80001)
    assert sketches.between(date(2020, 1, 1), date(2020, 1, 2)) == 0
    assert all(str(tmp_path) in file for file in sketches.rolling().inputFiles())


def test_dashboard_sample_is_uniform_and_deterministic(spark, medium_data, tmp_path):
    rides = load_reference_rides(medium_data, "true")
    sample = dashboard_ride_sample(spark, medium_data).toArrow()
    sampled_rides = rides.loc[sample["msg_offset"].to_pylist()]
    assert sampled_rides.index.nunique() == len(sample) == 5000 and set(
        sample["weight"].to_pylist()
    ) == {len(rides) / 5000}
    for key_fn in (lambda df: df.medallion, lambda df: df.arrived_at.dt.date):
        proportions = [
            key_fn(df).value_counts(normalize=True, dropna=False)
            for df in (rides, sampled_rides)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.03
    read_rides(spark, medium_data).repartition(5).write.parquet(
        table_path(str(tmp_path), "taxi_rides")
    )
    assert_same_rows(dashboard_ride_sample(spark, str(tmp_path)).toArrow(), sample)


def test_sample_of_small_table_includes_all_rows(spark, odd_data):
    sample = dashboard_ride_sample(spark, odd_data).collect()
    assert len(sample) == len(samples.read_rows(odd_data)) and {
        row.weight for row in sample
    } == {1.0}
