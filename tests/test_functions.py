from datetime import UTC, date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size, struct, unix_micros
from pyspark.sql.types import FloatType, LongType
from curbflow.functions import columns, geo, numbers, text, times
from curbflow.operators.rides import ride_ends
from tests.samples import INF, NAN


def evaluate(spark, column, schema: str, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def assert_evaluates_to(spark, column, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column, schema, cases))) == cases


POINT_SCHEMA = "lon float, lat float"


def test_bbox_includes_edges_and_excludes_nan(spark):
    cases = {
        (-73.9, 41.0): True,
        (-73.9, 40.5): True,
        (-73.7, 40.7): False,
        (-74.05, 40.7): False,
        (0.0, 0.0): False,
        (NAN, 40.7): False,
        (None, 40.7): None,
        (None, 50.0): False,
    }
    assert_evaluates_to(spark, geo.in_bbox("lon", "lat"), POINT_SCHEMA, cases)


def test_cell_id_has_no_bounds_check_and_never_raises(spark):
    cases = {
        (-73.9625, 40.715626): 56812,
        (73.9625, 40.715626): 56812,
        (-73.9, 41.0): 107,
        (-73.9, 40.5): 100107,
        (0.0, 0.0): 8252892,
        (NAN, 40.7): 59750,
        (None, 40.7): None,
        (INF, 40.7): None,
        (-73.9, -INF): None,
        (-73.9, -1e9): None,
    }
    assert_evaluates_to(spark, geo.cell_id("lon", "lat"), POINT_SCHEMA, cases)


def test_cell_centres_round_trip_to_cell_ids(spark):
    centres_df = spark.range(geo.BBOX_CELL_COUNT).withColumns(geo.cell_centre("id"))
    assert (
        centres_df.filter(geo.cell_id("centre_lon", "centre_lat") == col("id")).count()
        == geo.BBOX_CELL_COUNT
    )


def test_neighbours_do_not_wrap_around_the_grid(spark):
    cases = {
        0: [0, 1, 250, 251],
        499: [248, 249, 498, 499, 748, 749],
        99999: [99748, 99749, 99998, 99999],
    }
    assert_evaluates_to(spark, geo.neighbourhood_cells("cell"), "cell int", cases)
    assert (
        spark.range(geo.GRID_CELL_COUNT)
        .filter(size(geo.neighbourhood_cells("id")) != geo.neighbourhood_size("id"))
        .isEmpty()
    )


def test_zone_ids_use_row_major_order(spark):
    assert_evaluates_to(
        spark,
        geo.zone_id("cell"),
        "cell int",
        {24: 0, 25: 1, 6249: 9, 6250: 10, geo.BBOX_CELL_COUNT - 1: 169},
    )


def test_timestamp_parsing_requires_valid_datetime_and_exact_format(spark):
    invalid = [
        *(
            "2023-02-29 00:00:00",
            "2024-13-01 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
        ),
        *(
            "0000-01-01 00:00:00",
            "2024-1-01 00:00:00",
            "2024-01-01T00:00:00",
            "2024-01-01 00:00",
        ),
        *(
            "2024-01-01 00:00:00\n",
            " 2024-01-01 00:00:00",
            "2024-01-01 00:00:00.5",
            "",
            None,
        ),
    ]
    valid = {
        "2013-01-01 00:02:00": 1356998520,
        "2024-03-10 02:30:00": 1710037800,
        "1969-12-31 23:59:59": -1,
    }
    assert_evaluates_to(
        spark,
        times.parse_epoch_seconds("t"),
        "t string",
        {**valid, **dict.fromkeys(invalid)},
    )


def test_date_parts_use_utc_before_and_after_epoch(spark):
    parts = struct(
        times.utc_date("s"),
        times.hour_of_day("s"),
        times.hour_of_week("s"),
        columns.floor_to_multiple("s", 5),
    )
    cases = {
        -1: (date(1969, 12, 31), 23, 71, -5),
        1709510400: (date(2024, 3, 4), 0, 0, 1709510400),
    }
    assert_evaluates_to(spark, parts, "s bigint", cases)


@pytest.mark.parametrize(
    "zone, hour", [(None, 6), (UTC, 6), (timezone(timedelta(hours=2)), 8)]
)
def test_explicit_processing_time_is_truncated_to_milliseconds(spark, zone, hour):
    timestamp_col = times.processing_time(
        datetime(2024, 3, 12, hour, 0, 0, 123789, zone)
    )
    assert evaluate(spark, unix_micros(timestamp_col), "x int", [1]) == [
        1710223200123000
    ]


def test_is_not_blank_requires_code_point_above_space(spark):
    cases = {
        None: False,
        "": False,
        " \t\r\n": False,
        "\x00\x01": False,
        "\xa0": True,
        " x ": True,
        "\n\nx": True,
    }
    assert_evaluates_to(spark, text.is_not_blank("t"), "t string", cases)


def test_well_formed_id_is_exactly_32_uppercase_hex_digits(spark):
    invalid = [
        None,
        "",
        "A" * 31,
        "A" * 34,
        "a" * 32,
        "G" * 32,
        "A" * 31 + "\n",
        "Ä" * 16,
    ]
    cases = {"09AF" * 8: True, **dict.fromkeys(invalid, False)}
    assert_evaluates_to(spark, text.is_well_formed_id("t"), "t string", cases)


def test_payment_type_normalizes_only_ascii_case_and_spaces(spark):
    cases = {
        "CSH": "CSH",
        " crd  ": "CRD",
        "cſh": "OTHER",
        "CRD\t": "OTHER",
        "": "OTHER",
        None: "OTHER",
    }
    assert_evaluates_to(spark, text.normalize_payment_type("t"), "t string", cases)


def test_number_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        [
            "",
            "NaN",
            "Infinity",
            "4.5f",
            "0x1p3",
            "$4",
            "4,5",
            "٤",
            "\xa04",
            "9" * 45,
            None,
        ]
    )
    floats = {
        "\t4.50 ": 4.5,
        "+4.5e1": 45.0,
        "-0": 0.0,
        "1e-60": 0.0,
        "-1e39": None,
        **invalid,
    }
    assert_evaluates_to(
        spark, numbers.parse_number("t", FloatType()), "t string", floats
    )
    integers = {
        " +120\n": 120,
        "120.0": None,
        "1e2": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        **invalid,
    }
    assert_evaluates_to(
        spark, numbers.parse_number("t", LongType()), "t string", integers
    )


def test_format_float_handles_special_values(spark):
    cases = {
        27.0: "27.0",
        1e-4: "1.0E-4",
        -1.5e7: "-1.5E7",
        0.001: "0.001",
        0.0: "0.0",
        NAN: "NaN",
        -INF: "-Infinity",
    }
    assert_evaluates_to(
        spark, numbers.format_float("x"), "x float", {**cases, None: None}
    )


def test_format_float_returns_shortest_round_trip_string(spark):
    random_floats = (
        np.random.default_rng(0)
        .integers(0x00800000, 0x7F800000, 20000, np.int32)
        .view(np.float32)
    )
    values = np.concatenate(
        [
            random_floats,
            -random_floats[:99],
            np.float32(2) ** np.arange(-126, 128, dtype=np.float32),
        ]
    )

    def format_shortest(value) -> str:
        if 0.001 <= abs(float(value)) < 1e7:
            return np.format_float_positional(value, trim="0")
        return (
            np.format_float_scientific(value, trim="0", exp_digits=1)
            .replace("e+", "E")
            .replace("e", "E")
        )

    formatted = (
        spark.createDataFrame(pa.table({"x": values}))
        .select(numbers.format_float("x"))
        .toArrow()
    )
    assert formatted.column(0).to_pylist() == [
        format_shortest(value) for value in values
    ]
