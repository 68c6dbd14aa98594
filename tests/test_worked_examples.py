"""Tie-breaking and boundary tests with hand-computed expected rows. Times are seconds after `samples.START`."""

import math
from datetime import datetime, timedelta

import pytest

from curbflow.jobs import JOBS
from tests import samples
from tests.samples import NAN, ride

A, B = "A" * 32, "B" * 32


@pytest.fixture
def run(spark, tmp_path):
    def normalize_value(value):
        return (
            (value.replace(tzinfo=None) - samples.START).total_seconds()
            if isinstance(value, datetime)
            else value
        )

    def run_job(
        name: str, rows: list[dict], *columns: str, table: str = "taxi_rides", **options
    ) -> list[tuple]:
        result_df = JOBS[name](
            spark, samples.write_tables(tmp_path, **{table: rows}), **options
        ).select(*columns or "*")
        return [
            tuple(map(normalize_value, row.values()))
            for row in result_df.orderBy(result_df.columns).toArrow().to_pylist()
        ]

    return run_job


def get_cell_centers(pickup_cell: int, dropoff_cell: int) -> dict[str, float]:
    """Return the center coordinates of the pickup and drop-off grid cells, keyed by column name."""
    return {
        f"{endpoint}{axis}": degrees
        for endpoint, cell in (("pickup", pickup_cell), ("dropoff", dropoff_cell))
        for axis, degrees in (
            ("lon", -74.0493 + 0.0014 * (cell % 250)),
            ("lat", 40.999375 - 0.00125 * (cell // 250)),
        )
    }


def test_changelog_starts_at_zero_and_skips_later_null_totals(run):
    totals = [(A, None), (A, NAN), (A, None), (None, 1.0), (None, 1.0)]
    rides = [
        ride(n, medallion=medallion, total=total)
        for n, (medallion, total) in enumerate(totals)
    ]
    assert run("count_by_medallion_changelog", rides[::-1]) == [
        (0, True, A, 0),
        (1, False, A, 0),
        (1, True, A, 1),
        (3, True, None, 1),
        (4, False, None, 1),
        (4, True, None, 2),
    ]


def test_tumbling_window_includes_start_and_excludes_end(run):
    arrivals = [(0, "x"), (4.999999, " \t"), (4, None), (5, "\xa0"), (-0.000001, "")]
    messages = [
        {
            "msg_offset": n,
            "arrived_at": samples.START + timedelta(seconds=secs),
            "payload": payload,
        }
        for n, (secs, payload) in enumerate(arrivals)
    ]
    assert run("tumbling_message_counts", messages, table="raw_messages") == [
        (-5, 0, 1, 0),
        (0, 5, 3, 1),
        (5, 10, 1, 1),
    ]


def test_envelope_filter_requires_top_level_value_key(run):
    valid_payloads = ['{"value":null}', '{"value":null}', ' {"\\u0076alue":[]} ']
    invalid_payloads = [
        '{"Value":1}',
        '{"a":{"value":1}}',
        '{"a":"value"}',
        '{"value":1',
        '[{"value":1}]',
        '{"value":1} x',
    ]
    actual = run(
        "filter_envelopes_with_value",
        samples.messages([*valid_payloads, *invalid_payloads, None]),
        table="envelope_messages",
    )
    assert actual == list(enumerate(valid_payloads))


def test_popular_area_requires_three_rides_per_window(run):
    rides = [
        ride(n, secs, dropofftime=None, **get_cell_centers(7, 0))
        for n, secs in enumerate([0, 299, 899, 900])
    ]
    assert run(
        "popular_areas_stream", rides, "window_end", "cell", "ride_end", "rides"
    ) == [(900, 7, "pickup", 3)]


def test_routes_rank_by_rides_then_recency_then_cells(run):
    routes = [
        (9, 9, 1),
        (9, 9, 1),
        (8, 8, 3),
        (1, 2, 2),
        (1, 1, 2),
        (2, 0, 2),
        *((3, n, 1) for n in range(6)),
    ]
    rides = [
        ride(n, 0, secs, **get_cell_centers(pickup, dropoff))
        for n, (pickup, dropoff, secs) in enumerate(routes)
    ]
    ranking = [
        (9, 9, 2),
        (8, 8, 1),
        (1, 1, 1),
        (1, 2, 1),
        (2, 0, 1),
        *((3, n, 1) for n in range(5)),
    ]
    expected = [
        (window_end, rank, *route)
        for window_end in (600, 1200, 1800)
        for rank, route in enumerate(ranking, 1)
    ]
    assert run("frequent_routes_stream", rides) == expected


def test_profitability_is_lower_median_profit_divided_by_empty_taxi_count(run):
    rides = [
        ride(1, 0, -900, medallion="waiting", **get_cell_centers(9, 5)),
        ride(2, 0, -901, medallion="gone", **get_cell_centers(9, 5)),
        ride(3, 0, 0, medallion="moved", fare_amount=4.0, **get_cell_centers(5, 5)),
        ride(4, 0, 0, medallion="moved", fare_amount=20.0, **get_cell_centers(5, 6)),
        ride(5, 0, 899, medallion="fresh", fare_amount=-1.0, **get_cell_centers(5, 5)),
        ride(6, 0, 899, medallion=None, **get_cell_centers(9, 5)),
    ]
    assert run("profitable_areas_stream", rides) == [(900, 5, 5.0, 2, 2.5)]


def test_adjacent_and_duplicate_rides_do_not_count_as_overlaps(run):
    rides = [ride(1, 0, 100), ride(2, 0, 100), ride(3, 100, 50), ride(4, 90, 30)]
    rides += [ride(5, 10, 0), ride(6, 5, 1, licenseid=None)]
    assert run("overlapping_rides", rides) == [
        (1, A, 2, 11),
        (3, A, 1, 20),
        (4, A, 2, 30),
        (6, A, 1, 1),
    ]


def test_idle_gaps_are_negative_for_overlaps_and_distance_requires_both_locations(run):
    rides = [
        ride(4, 0, 50, **get_cell_centers(0, 0)),
        ride(9, 0, 50),
        ride(2, 0, 80, **get_cell_centers(1000, 0)),
    ]
    rides += [ride(3, 99_999, pickuplon=0.0)]
    assert run("taxi_idle_gaps", rides) == [
        (2, A, 4, -50, pytest.approx(555, abs=1)),
        (3, A, 2, 99_919, None),
    ]


def test_returning_driver_starts_new_period_even_at_same_timestamp(run):
    rides = [
        ride(1, 0),
        ride(2, 60),
        ride(3, 60, licenseid="c"),
        ride(4, 60),
        ride(5, 70, licenseid=None),
        ride(6, 80),
    ]
    assert run("taxi_driver_history", rides) == [
        (A, 1, B, 0, 60, 2),
        (A, 2, "c", 60, 60, 1),
        (A, 3, B, 60, None, 2),
    ]


def test_missing_pickup_is_imputed_from_latest_dropoff_in_preceding_30_minutes(run):
    donor_rides = [
        ride(1, 0, 100, **get_cell_centers(0, 1)),
        ride(2, 50, 50, **get_cell_centers(0, 2)),
        ride(3, 100, 0, **get_cell_centers(0, 3)),
    ]
    missing_pickup_rides = [
        ride(n, secs, pickuplon=NAN, dropofflon=0.0)
        for n, secs in ((4, 99), (5, 100), (6, 1900), (7, 1901))
    ]
    actual = run(
        "repair_missing_pickups",
        donor_rides + missing_pickup_rides,
        "msg_offset",
        "donor_offset",
        "cell",
    )
    assert actual == [(4, None, None), (5, 2, 2), (6, 3, 3), (7, None, None)]


def test_hot_spot_wraps_around_midnight_but_not_grid_edges(run):
    total_bins = 2_400_000

    def approx_z_score(neighborhood_size: int) -> float:
        return pytest.approx(
            math.sqrt((total_bins - neighborhood_size) / neighborhood_size)
        )

    assert run("space_time_hot_spots", [ride(1, **get_cell_centers(0, 0))]) == [
        (cell, hour, int((cell, hour) == (0, 23)), 1, approx_z_score(neighborhood_size))
        for cell, neighborhood_size in ((0, 12), (1, 18), (250, 18), (251, 27))
        for hour in (0, 22, 23)
    ]


def test_meter_is_suspect_only_above_three_standard_errors(run):
    fleet = {"A": (9, 9), "B": (16, 16), "C": (25, 0)}
    readings = [
        (letter * 32, n < faulty_count)
        for letter, (ride_count, faulty_count) in fleet.items()
        for n in range(ride_count)
    ]
    rides = [
        ride(n, medallion=medallion, total=None if is_faulty else 10.0)
        for n, (medallion, is_faulty) in enumerate(readings)
    ]
    actual = run(
        "find_faulty_meters", rides, "medallion", "fleet_rate", "z_score", "is_suspect"
    )
    assert actual == [
        (A, 0.5, 3.0, False),
        (B, 0.5, 4.0, True),
        ("C" * 32, 0.5, -5.0, False),
    ]


def test_next_fare_max_wait_is_inclusive(run):
    rides = [
        ride(1, 0, 10),
        ride(2, 10, 10, total=1500.0),
        ride(3, 120, 10, total=20.0),
        ride(4, 231, 10),
    ]
    assert run("wait_for_next_fare", rides, longest_wait_secs=100) == [
        (72, 23, 4, 2, 0, 760.0)
    ]


def test_driver_revenue_sums_finite_totals_using_latest_corrections(run):
    rides = [
        ride(1, 0, 1800, total=5.0),
        ride(2, 0, 1800, total=1500.0),
        ride(3, 2000, 1600, total=-100.0),
        ride(4, 0, 86401),
        ride(5, 0, 3600, licenseid="C" * 32, total=1400.0),
        ride(6, 0, 0, licenseid="D" * 32),
    ]
    assert run("rank_driver_takings", rides) == [
        (B, 1, 1.0, 1400.0, 1, 1, 1),
        ("C" * 32, 1, 1.0, 1400.0, 2, 6, 0),
        ("D" * 32, None, None, None, None, None, 1),
    ]


def test_malformed_license_ids_do_not_count_as_distinct_drivers(run):
    rides = [
        ride(n, licenseid=license_id)
        for n, license_id in enumerate([B, "", " ", "N/A", B[:20], B.lower()])
    ]
    assert run("release_trip_counts", rides, "level", "rides") == [("withheld", 6)]


def test_forecast_uses_older_weeks_of_history(run):
    weeks_3_to_9 = [ride(hour, -(21 * 24 + hour) * 3600) for hour in range(7 * 168)]
    assert (
        run("forecast_area_demand", weeks_3_to_9, "forecast")
        == [(pytest.approx(1),)] * 168
    )


def test_territories_deduplicate_by_offset_and_require_string_medallions(run):
    valid_payloads = [
        '{"medallion":"7","Area":2}',
        '{"medallion":"7","Area":0}',
        '{"medallion":"x","Area":99999}',
    ]
    invalid_payloads = [
        '{"medallion":7,"Area":1}',
        '{"medallion":"","Area":1}',
        '{"medallion":"7","Area":100000}',
    ]
    messages = samples.messages(valid_payloads + invalid_payloads)
    columns = (
        "medallion",
        "records",
        "top_area",
        "top_share",
        "centre_lon",
        "radius_metres",
    )
    assert run(
        "taxi_territories", messages + messages[:1], *columns, table="enriched_messages"
    ) == [
        ("7", 2, 0, 0.5, pytest.approx(-74.0479), pytest.approx(0.0014 * 84300)),
        ("x", 1, 99999, 1.0, pytest.approx(-73.7007), 0.0),
    ]
