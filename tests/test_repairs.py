"""Repairs fix only unambiguous errors. The invalid rides in these tests are synthetic."""

import json
import math
import re

import numpy as np
import pytest

from curbflow.plans.quality import split_by_faults
from curbflow.plans.repairs import (
    repair_meter_slips,
    salvage_drifted_rides,
    repair_common_errors,
)
from curbflow.schemas import RIDE, RIDE_COLUMNS, is_text
from curbflow.sources.tables import read_rides
from tests import samples
from tests.comparing import assert_same_rows, load_reference_rides


def test_repairs_each_error_type(spark, tmp_path):
    error_cases = {
        "medallion": {"medallion": "a" * 32},
        "licenseid": {"licenseid": f"\t{'B' * 32}\xa0"},
        "pickup_point": {"pickuplon": 40.75, "pickuplat": -73.98},
        "dropoff_point": {"dropofflon": 73.97},
        "duration": {"trip_time_in_secs": 10},
        "medallion,dropoff_point": {"medallion": " " + "A" * 32, "dropofflat": -40.76},
    }
    records = [
        samples.ride(0),
        *(
            samples.ride(n, **overrides)
            for n, overrides in enumerate(error_cases.values(), 1)
        ),
    ]
    data_dir = samples.write_tables(tmp_path, taxi_rides=records)
    repaired = repair_meter_slips(spark, data_dir).orderBy("msg_offset")
    clean_ride = (
        read_rides(spark, data_dir)
        .filter("msg_offset = 0")
        .select(RIDE_COLUMNS)
        .first()
    )
    assert [(row.repairs, row[1:-1]) for row in repaired.collect()] == [
        (name, tuple(clean_ride)) for name in error_cases
    ]


def test_unrepairable_values_are_unchanged(spark, tmp_path):
    unrepairable_cases = [
        {"medallion": "abc", "licenseid": None},
        {"pickuplon": 0.0, "pickuplat": 0.0, "dropofflon": None},
        {"pickuplon": samples.NAN, "dropofflon": 75.0},
        {"trip_time_in_secs": 10, "dropofftime": None},
        {"trip_time_in_secs": 20},
    ]
    records = [
        samples.ride(n, **overrides) for n, overrides in enumerate(unrepairable_cases)
    ]
    rides = read_rides(spark, samples.write_tables(tmp_path, taxi_rides=records))
    result = repair_common_errors(rides).toArrow()
    assert set(result["repairs"].to_pylist()) == {None}
    assert_same_rows(result.drop_columns("repairs"), rides.toArrow())


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_repairs_match_row_by_row_reference(spark, request, data):
    def is_in_city(lon, lat) -> bool:
        return -74.05 <= float(lon) <= -73.7 and 40.5 <= float(lat) <= 41

    def detect_errors(ride):
        for name in ("medallion", "licenseid"):
            text = str(getattr(ride, name))
            if re.fullmatch(
                "[ \t\xa0]*[0-9A-Fa-f]{32}[ \t\xa0]*", text
            ) and not re.fullmatch("[0-9A-F]{32}", text):
                yield name
        for endpoint in ("pickup", "dropoff"):
            lon = getattr(ride, f"{endpoint}lon")
            lat = getattr(ride, f"{endpoint}lat")
            if not is_in_city(lon, lat) and (
                is_in_city(-abs(lon), abs(lat)) or is_in_city(-abs(lat), abs(lon))
            ):
                yield f"{endpoint}_point"
        minutes = (ride.dropoff_s - ride.pickup_s) / 60
        if minutes >= 2 and ride.trip_time_in_secs in (
            math.floor(minutes),
            math.ceil(minutes),
        ):
            yield "duration"

    data_dir = request.getfixturevalue(data)
    expected = {
        ride.Index: errors
        for ride in load_reference_rides(data_dir, "true").itertuples()
        if (errors := [*detect_errors(ride)])
    }
    actual = repair_meter_slips(spark, data_dir).collect()
    assert (
        expected
        and {row.msg_offset: row.repairs.split(",") for row in actual} == expected
    )


def test_repair_is_idempotent_and_increases_valid_ride_count(spark, medium_data):
    rides = read_rides(spark, medium_data)
    repaired = repair_common_errors(rides).drop("repairs")
    assert repair_common_errors(repaired).filter("repairs != ''").isEmpty()
    assert split_by_faults(repaired)[0].count() > split_by_faults(rides)[0].count()


def test_schema_drift_recovery_fills_nulls_without_overwriting(spark, tmp_path):
    payloads = [
        '{"LICENSEID":"a","total":" 4.5","fare_amount":"$3","trip_time_in_secs":"60"}',
        '{"total":1,"Total":2,"pickuplon":-73,"PickUpLon":-74}',
        '{"total":"N/A","meter":{"total":1}}',
        '{"Total":1',
    ]
    rides = salvage_drifted_rides(
        spark, samples.write_tables(tmp_path, raw_messages=samples.messages(payloads))
    )
    actual = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rides.collect()
    ]
    assert actual == [
        {
            "msg_offset": 0,
            "licenseid": "a",
            "trip_time_in_secs": 60,
            "total": 4.5,
            "recovered_fields": 3,
        },
        {"msg_offset": 1, "pickuplon": -74, "total": 1, "recovered_fields": 1},
    ]


def test_schema_drift_recovery_matches_python_reference_on_full_topic(
    spark, medium_data
):
    def recover_fields(fields: dict) -> dict:
        lowercase_fields = {key.lower(): value for key, value in fields.items()}
        values = {}
        for field in RIDE:
            strict = fields.get(field.name)
            lenient = lowercase_fields.get(field.name.lower())
            is_integer = field.name == "trip_time_in_secs"
            if is_text(field):
                if strict is None and lenient is not None:
                    values[field.name.lower()] = lenient
            elif type(strict) not in ((int,) if is_integer else (int, float)):
                if re.fullmatch(
                    r"-?\d+" if is_integer else r"-?\d+(\.\d+)?(e[+-]?\d+)?",
                    str(lenient),
                ):
                    values[field.name.lower()] = (
                        int(lenient) if is_integer else float(np.float32(lenient))
                    )
        return values

    expected = {}
    for message in samples.read_rows(medium_data, "raw_messages"):
        try:
            fields = json.loads(message["payload"] or "")
        except ValueError:
            continue
        if isinstance(fields, dict) and (values := recover_fields(fields)):
            expected[message["msg_offset"]] = {
                **values,
                "recovered_fields": len(values),
            }
    rides = {
        row.msg_offset: row.asDict()
        for row in salvage_drifted_rides(spark, medium_data).collect()
    }
    assert expected and rides.keys() == expected.keys()
    assert all(
        values.items() <= rides[offset].items() for offset, values in expected.items()
    )
