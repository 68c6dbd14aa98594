"""Tests for batch job outputs, rerun behaviour, and jobs that cannot be expressed in SQL."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pytest

from curbflow.definitions import load_job_sql
from curbflow.plans import (
    daily_loads,
    dispatch,
    drift,
    estimates,
    networks,
    quality,
    release,
    rides,
    sharing,
    unified,
)
from curbflow.schemas import COMPACT_COLUMNS
from curbflow.sinks.tables import Table
from curbflow.sources.tables import read_rides
from tests import samples
from tests.comparing import assert_same_rows, load_reference_rides, run_duckdb_sql


def test_ride_text_format(spark, tmp_path):
    edge_case_ride = samples.ride(
        2,
        medallion=None,
        licenseid="a,b",
        pickuplon=1e-4,
        pickuplat=None,
        total=samples.NAN,
    )
    rows = [
        samples.ride(1, medallion="m", licenseid=""),
        edge_case_ride,
        samples.ride(3, dropofftime=""),
    ]
    assert dict(
        rides.format_ride_text(
            spark, samples.write_tables(tmp_path, taxi_rides=rows)
        ).collect()
    ) == {
        1: "[m,,1710027000000,1710027600000,-73.98,40.75,-73.97,40.76,10.0]",
        2: "[null,a,b,1710027000000,1710027600000,1.0E-4,null,-73.97,40.76,NaN]",
    }


def test_ride_text_matches_python_formatting_on_edge_cases(spark, odd_data):
    def format_value(value) -> str:
        if not isinstance(value, float):
            return "null" if value is None else str(value)
        if not np.isfinite(value):
            return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(value)]
        if value == 0 or 0.001 <= abs(value) < 1e7:
            return np.format_float_positional(np.float32(value), trim="0")
        return (
            np.format_float_scientific(np.float32(value), trim="0", exp_digits=1)
            .upper()
            .replace("+", "")
        )

    reference = load_reference_rides(odd_data, "pickup_s + dropoff_s IS NOT NULL")
    expected = {}
    for ride in samples.read_rows(odd_data):
        if (offset := ride["msg_offset"]) in reference.index:
            ride.update(
                pickuptime=1000 * reference.pickup_s[offset],
                dropofftime=1000 * reference.dropoff_s[offset],
            )
            expected[offset] = (
                f"[{','.join(format_value(ride[name]) for name in COMPACT_COLUMNS)}]"
            )
    assert dict(rides.format_ride_text(spark, odd_data).collect()) == expected


def test_drift_is_flagged_only_on_day_of_switch_to_kilometres(spark, tmp_path):
    miles = np.random.default_rng(0).uniform(1, 2, 900)
    rows = [
        samples.ride(
            n, n // 300 * 86400, trip_distance=distance * (1.609 if n >= 600 else 1)
        )
        for n, distance in enumerate(miles)
    ]
    drifted_df = drift.daily_value_drift(
        spark, samples.write_tables(tmp_path, taxi_rides=rows)
    ).where("has_drifted")
    assert [(row.load_date, row.field) for row in drifted_df.collect()] == [
        (date(2024, 3, 11), "trip_distance")
    ]


def test_duplicates_do_not_count_towards_anonymity_threshold(spark, tmp_path):
    distinct_rides = [samples.ride(n, licenseid=f"{n:032X}") for n in range(5)]
    duplicates = [samples.ride(n, pickuplon=-73.8) for n in range(5, 25)]
    counts = release.release_trip_counts(
        spark, samples.write_tables(tmp_path, taxi_rides=distinct_rides + duplicates)
    ).collect()
    assert sorted((row.level, row.pickup_area, row.rides) for row in counts) == [
        ("cell_hour", 50049, 5),
        ("withheld", None, 20),
    ]


def test_backfill_overwrites_only_requested_date(spark, odd_data, tmp_path):
    day = date(2024, 3, 10)
    backfill_time = datetime(2025, 1, 1, tzinfo=UTC)
    initial = rides.enrich_rides_backfill(spark, odd_data, str(tmp_path)).toArrow()
    backfilled = rides.enrich_rides_backfill(
        spark, odd_data, str(tmp_path), backfill_time, [day]
    ).toArrow()
    assert_same_rows(
        backfilled.drop_columns("stamped_at"), initial.drop_columns("stamped_at")
    )
    assert {
        (row["arrival_date"] == day, row["stamped_at"] == backfill_time)
        for row in backfilled.to_pylist()
    } == {
        (True, True),
        (False, False),
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (daily_loads.merge_ride_corrections, "current_rides"),
        (daily_loads.refresh_daily_taxi_totals, "daily_totals"),
    ],
)
def test_loads_are_idempotent_and_order_independent(
    spark, odd_data, tmp_path, job, table
):
    days = sorted({row["arrived_at"].date() for row in samples.read_rows(odd_data)})
    for load_dates in (days[-1:], days[1:2], days[1:2], None, None):
        result_df = job(spark, odd_data, str(tmp_path), load_dates)
    assert_same_rows(result_df.toArrow(), run_duckdb_sql(load_job_sql(job), odd_data))
    applied_loads = Table(spark, str(tmp_path / table), "medallion string").notes()[
        "loads"
    ]
    assert [*map(date.fromisoformat, applied_loads)] == [
        days[-1],
        days[1],
        days[0],
        *days[2:-1],
    ]


@pytest.mark.parametrize(
    "job",
    [
        daily_loads.merge_ride_corrections,
        daily_loads.refresh_daily_taxi_totals,
        estimates.approx_rolling_drivers,
    ],
)
def test_loads_with_new_rows_are_reprocessed(spark, odd_data, tmp_path, job):
    deliveries = samples.read_rows(odd_data)
    for received_rows in (deliveries[:-20:2], deliveries[:-20], deliveries):
        result_df = job(
            spark,
            samples.write_tables(tmp_path, taxi_rides=received_rows),
            str(tmp_path / "job"),
        )
    assert_same_rows(result_df.toArrow(), job(spark, odd_data).toArrow())


def test_load_rewrites_only_affected_partitions(spark, tmp_path):
    late_ride = samples.ride(3, arrived_at=datetime(2024, 3, 20))
    data_dir = samples.write_tables(
        tmp_path, taxi_rides=[samples.ride(1), samples.ride(2, 86400), late_ride]
    )
    files_before, files_after = (
        set(
            daily_loads.refresh_daily_taxi_totals(
                spark, data_dir, str(tmp_path), load_dates
            ).inputFiles()
        )
        for load_dates in ([date(2024, 3, 9), date(2024, 3, 10)], [date(2024, 3, 20)])
    )
    assert [Path(file).parent.name for file in files_after - files_before] == [
        "dropoff_date=2024-03-09"
    ]
    assert [Path(file).parent.name for file in files_after & files_before] == [
        "dropoff_date=2024-03-10"
    ]


def test_deliveries_without_a_key_are_quarantined(spark, odd_data, tmp_path):
    merged_count = (
        daily_loads.merge_ride_corrections(spark, odd_data, str(tmp_path))
        .groupBy()
        .sum("deliveries")
        .first()[0]
    )
    quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert quarantined_count and merged_count + quarantined_count == len(
        samples.read_rows(odd_data)
    )


def test_validation_routes_each_ride_to_clean_or_quarantine(spark, odd_data, tmp_path):
    invalid_offsets = {
        row.msg_offset
        for row in quality.validate_rides(spark, odd_data, str(tmp_path)).collect()
    }
    clean, quarantined = (
        [row.msg_offset for row in spark.read.parquet(str(tmp_path / name)).collect()]
        for name in ("clean", "quarantine")
    )
    assert sorted(quarantined) == sorted(invalid_offsets)
    assert sorted(clean + quarantined) == sorted(
        row["msg_offset"] for row in samples.read_rows(odd_data)
    )


def test_unified_table_keeps_latest_record_from_highest_priority_feed(spark, tmp_path):
    def make_version(total: float, **overrides) -> dict:
        return samples.ride(0, total=total, **overrides)

    lines = [
        samples.ride_line(make_version(3)),
        samples.ride_line(make_version(4, medallion="b")),
        "x",
    ]
    data_dir = samples.write_tables(
        tmp_path,
        raw_messages=samples.messages(
            [*(samples.ride_json(make_version(total)) for total in (2, 1)), "{}"]
        ),
        ride_csv_lines=[
            {"file_name": "f", "line_no": n, "line_text": line}
            for n, line in enumerate(lines)
        ],
        string_records=[{"medallion": "c", "licenseid": "c", "pickuptime": "never"}],
        compact_messages=samples.messages(
            [samples.compact_json(make_version(5, medallion="b")).encode(), b"\xff"]
        ),
    )
    unified.unify_ride_feeds(spark, data_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "rides")).select(
        "feed", "total", "dropofftime", "records"
    )
    assert sorted(map(tuple, stored_df.collect())) == [
        ("csv", 4, 1710027600000, 2),
        ("json", 1, 1710027600000, 3),
    ]
    errors_by_feed = dict(
        spark.read.parquet(str(tmp_path / "quarantine"))
        .select("feed", "fault")
        .collect()
    )
    assert errors_by_feed == {
        "json": "no_id",
        "csv": "unreadable",
        "strings": "bad_time",
        "compact": "unreadable",
    }


@pytest.mark.parametrize("few", [0, 10**6], ids=["timelines_only", "comparisons_only"])
def test_both_partner_search_strategies_match_all_pairs_sql(spark, odd_data, few):
    partners_df = sharing.find_sharing_partners(read_rides(spark, odd_data), few)
    assert_same_rows(
        partners_df.toArrow(),
        run_duckdb_sql(load_job_sql(sharing.shareable_rides), odd_data),
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_flow_rank_matches_reference_power_iteration(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference = load_reference_rides(data_dir, "pickup_cell + dropoff_cell IS NOT NULL")
    cells, cell_indices = np.unique(
        np.concatenate([reference.pickup_cell, reference.dropoff_cell]),
        return_inverse=True,
    )
    source, target = cell_indices.reshape(2, -1)
    departures, arrivals = (
        np.bincount(indices, minlength=len(cells)) for indices in (source, target)
    )
    score = np.full(len(cells), 1 / len(cells))
    for _ in range(300):
        score = 0.85 * np.bincount(
            target, score[source] / departures[source], len(cells)
        )
        score += (1 - score.sum()) / len(cells)
    ranks = (
        networks.area_flow_rank(spark, data_dir).toArrow().sort_by("cell").to_pandas()
    )
    assert ranks[["cell", "departures", "arrivals"]].values.T.tolist() == [
        [*cells],
        [*departures],
        [*arrivals],
    ]
    np.testing.assert_allclose(ranks.score, score, rtol=1e-7)


@pytest.mark.parametrize("data, margin", [("medium_data", 0.2), ("odd_data", 0.05)])
def test_districts_exceed_grid_modularity_and_do_not_depend_on_partitioning(
    spark, request, settings, data, margin
):
    data_dir = request.getfixturevalue(data)
    reference = load_reference_rides(data_dir, "pickup_cell != dropoff_cell")

    def compute_modularity(cell_to_district) -> float:
        source = reference.pickup_cell.map(cell_to_district)
        target = reference.dropoff_cell.map(cell_to_district)
        return (source == target).mean() - sum(
            (degree / (2 * len(reference))) ** 2
            for degree in Counter([*source, *target]).values()
        )

    result = networks.flow_districts(spark, data_dir).toArrow()
    districts = result.to_pandas().set_index("cell", drop=False)
    assert districts.ride_ends.to_dict() == Counter(
        [*reference.pickup_cell, *reference.dropoff_cell]
    )
    assert (
        districts.groupby("district_id").cell.transform("min") == districts.district_id
    ).all()
    grid_modularity = compute_modularity(
        lambda cell: cell % 250 // 25 + 10 * (cell // 6250)
    )
    assert compute_modularity(districts.district_id) > grid_modularity + margin
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(networks.flow_districts(spark, data_dir).toArrow(), result)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_ride_chains_are_feasible_and_maximal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference = load_reference_rides(
        data_dir, "pickup_cell + dropoff_cell IS NOT NULL AND dropoff_s > pickup_s"
    )
    reference = reference.drop_duplicates(
        ["medallion", "licenseid", "pickup_s", "dropoff_s"]
    )

    def compute_pairwise_gaps(suffix: str) -> np.ndarray:
        return (
            reference[f"pickup{suffix}"].to_numpy(float)
            - reference[f"dropoff{suffix}"].to_numpy(float)[:, None]
        )

    wait_s = compute_pairwise_gaps("_s")
    distance_m = np.hypot(
        compute_pairwise_gaps("lon") * 84300, compute_pairwise_gaps("lat") * 111000
    )
    offsets = reference.index.to_numpy()
    feasible_links = {
        (offsets[a], offsets[b])
        for a, b in np.argwhere((wait_s >= 60) & (wait_s <= 900) & (distance_m <= 400))
    }

    chained_rides = dispatch.chain_rides_into_fleet(spark, data_dir).collect()
    assert sorted(row.msg_offset for row in chained_rides) == [*offsets]
    links = {
        row.msg_offset: row.next_offset
        for row in chained_rides
        if row.next_offset is not None
    }
    successors = set(links.values())
    assert (
        links and len(successors) == len(links) and set(links.items()) <= feasible_links
    )
    assert all(a in links or b in successors for a, b in feasible_links)
    chain_by_offset = {row.msg_offset: row.chain_id for row in chained_rides}
    assert all(chain_by_offset[a] == chain_by_offset[b] for a, b in links.items())
    assert all(
        chain_by_offset[offset] == offset
        for offset in offsets
        if offset not in successors
    )
