"""Tests for decoding each wire format. All corrupt messages and lines are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

from curbflow.functions.json_text import is_json_object
from curbflow.plans.feeds import decode_avro_rides, load_csv_rides
from curbflow.plans.quality import message_schema_drift
from curbflow.schemas import RIDE, RIDE_COLUMNS, TEXT_RIDE, select_fields
from curbflow.sources.avro_messages import decode_avro
from curbflow.sources.json_messages import decode_json
from curbflow.sources.text_records import cast_text_records
from tests import samples

FIELDS = select_fields(RIDE, "medallion", "trip_time_in_secs", "total")
MALFORMED_ROW = (False, None, None, None)


def decoded(spark, payloads: list, payload_type: str = "string") -> list[tuple]:
    messages_df = spark.createDataFrame(
        [(payload,) for payload in payloads], f"payload {payload_type}"
    )
    return [
        tuple(row) for row in decode_json(messages_df, FIELDS).drop("payload").collect()
    ]


def test_json_fields_are_validated_independently(spark):
    cases = {
        "{}": (None, None, None),
        ' {"total": 4.5,\n "medallion": " a"} \r\n': (" a", None, 4.5),
        '{"medallion":"a","total":"4.5","trip_time_in_secs":60}': ("a", 60, None),
        '{"total":"NaN","trip_time_in_secs":60.0}': (None, None, None),
        '{"total":4,"trip_time_in_secs":9223372036854775808}': (None, None, 4.0),
        '{"total":1e39,"trip_time_in_secs":[1]}': (None, None, math.inf),
        '{"total":-1e999,"trip_time_in_secs":true}': (None, None, -math.inf),
        '{"total":1,"total":2}': (None, None, 2.0),
        '{"total":1,"total":"1"}': (None, None, None),
        '{"total":"x","total":3,"trip_time_in_secs":1,"trip_time_in_secs":1.5}': (
            None,
            None,
            3.0,
        ),
        '{"Total":1,"meter":{"total":2,"total":3}}': (None, None, None),
        '{"medallion":{"a":[1,"}"]},"t\\u006ftal":2}': ('{"a":[1,"}"]}', None, 2.0),
        '{"medallion":"a","fault":"x"}': ("a", None, None),
    }
    assert decoded(spark, list(cases)) == [(True, *values) for values in cases.values()]


def test_json_decoding_requires_exactly_one_valid_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "17",
            '"x"',
            '[{"total":1}]',
            '{"total":1',
            '{"a":{"total":1}',
        ),
        *(
            '{"total":1} x',
            '{"total":1}{"total":2}',
            '{"total":1},{"total":2}',
            '{"total":1}}',
            '{"total":1}] }',
        ),
        *("{'total':1}", '{"total":NaN}', '{"total":01}', '{"total":1,}'),
        *(
            '{"medallion":"a\nb"}',
            '{"medallion":"\\q"}',
            '""',
            "{},null]}",
            '{}],"x":[{}',
        ),
    ]
    assert decoded(spark, payloads) == [MALFORMED_ROW] * len(payloads)
    assert decoded(
        spark, [b'{"medallion":"\xff"}', '{"medallion":"é"}'.encode()], "binary"
    ) == [
        MALFORMED_ROW,
        (True, "é", None, None),
    ]


def test_json_decoding_matches_stdlib_on_fuzzed_messages(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def decode_with_stdlib(payload: str) -> tuple:
        try:
            fields = json.loads(payload, parse_constant=reject_constant)
        except ValueError:
            return MALFORMED_ROW
        if not isinstance(fields, dict):
            return MALFORMED_ROW
        secs = fields.get("trip_time_in_secs")
        total = fields.get("total")
        total = float(np.float32(total)) if type(total) in (int, float) else None
        return True, fields.get("medallion"), secs if type(secs) is int else None, total

    rng = random.Random(3)
    payloads = []
    for _ in range(4000):
        extra_field = rng.choice(["", ',"m":{"total":[1,"x"]}', ',"total":7'])
        characters = list(
            f'{{"medallion":"a\\"b","total":4.25,"trip_time_in_secs":120{extra_field}}}'
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(
                ["", *'{}[]",:\\ .-e1\n']
            )
        payloads.append("".join(characters))
    assert decoded(spark, payloads) == [
        decode_with_stdlib(payload) for payload in payloads
    ]
    is_object_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "p string"
    ).select(is_json_object("p"))
    assert [row[0] for row in is_object_df.collect()] == [
        decode_with_stdlib(payload)[0] for payload in payloads
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark, tmp_path):
    payloads = [
        '{"total":1,"t\\u006ftal":"1","x":{"y":1,"y":2},"":"\\"s","z":[false],"surcharge":null}',
        '{"a":1} x',
    ]
    drift_df = message_schema_drift(
        spark, samples.write_tables(tmp_path, raw_messages=samples.messages(payloads))
    )
    assert sorted(
        map(tuple, drift_df.select("field_name", "json_kind", "verdict").collect())
    ) == [
        ("", "string", "unknown_key"),
        ("surcharge", "null", "ok"),
        ("total", "string", "wrong_kind"),
        ("x", "object", "unknown_key"),
        ("z", "array", "unknown_key"),
    ]


def make_ride_line(**overrides) -> str:
    return samples.ride_line(samples.ride(0, **overrides))


@pytest.fixture
def csv_folder(tmp_path) -> str:
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "depot.csv").write_bytes(
        "\r\n".join(
            [make_ride_line(), "", make_ride_line(), make_ride_line(pickuptime="soon")]
        ).encode()
    )
    return str(tmp_path / "csv")


def test_csv_load_quarantines_invalid_lines(spark, csv_folder, tmp_path):
    rides = (
        load_csv_rides(spark, csv_folder, str(tmp_path / "job")).toArrow().to_pylist()
    )
    assert [(ride["dropofftime"], ride["total"]) for ride in rides] == [
        (1710027600000, 10.0)
    ] * 2
    assert rides[0]["event_time"] == datetime(2024, 3, 9, 23, 40, tzinfo=UTC)
    quarantined_df = spark.read.parquet(str(tmp_path / "job" / "quarantine")).select(
        "file_name", "verdict"
    )
    assert sorted(map(tuple, quarantined_df.collect())) == [
        ("depot.csv", "bad_time"),
        ("depot.csv", "blank"),
    ]


def test_strict_csv_load_fails_on_invalid_line(spark, csv_folder):
    with pytest.raises(PySparkException, match="refused CSV line: blank: depot.csv"):
        load_csv_rides(spark, csv_folder, strict=True).count()


def test_avro_messages_round_trip_or_are_quarantined(spark, medium_data, tmp_path):
    payloads = {
        row["msg_offset"]: row["payload"]
        for row in samples.read_rows(medium_data, "avro_messages")
    }
    rides = decode_avro_rides(spark, medium_data, str(tmp_path)).toArrow().to_pylist()
    corrupt_offsets = {ride["msg_offset"] for ride in rides if not ride["decoded"]}
    assert len(rides) == len(payloads) and 0 < len(corrupt_offsets) < 0.03 * len(rides)
    for ride in rides:
        if ride["decoded"]:
            assert samples.ride_avro(ride) == payloads[ride["msg_offset"]]
        else:
            assert {ride[name] for name in RIDE_COLUMNS} == {None}
    assert {
        row.msg_offset
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    } == corrupt_offsets


def test_corrupt_avro_message_does_not_affect_adjacent_messages(spark):
    ride = samples.ride(
        0, medallion="é" * 200, licenseid="", trip_time_in_secs=-(2**31), total=math.nan
    )
    valid_payload = samples.ride_avro(ride)
    short_payload = samples.ride_avro(samples.ride(0, medallion=""))
    corrupt_payloads = [
        *(valid_payload[:length] for length in range(len(valid_payload))),
        *(None, valid_payload + b"\0", valid_payload + valid_payload, b"\xff" * 40),
        *(
            prefix + short_payload[1:]
            for prefix in (
                b"\x01",
                b"\x02\xff",
                samples.avro_integer(2**62),
                b"\x80" * 9 + b"\x02",
            )
        ),
        samples.ride_avro({**ride, "trip_time_in_secs": 2**31}),
    ]
    payloads = [
        (payload,)
        for corrupt_payload in corrupt_payloads
        for payload in (corrupt_payload, valid_payload)
    ]
    rows = (
        decode_avro(spark.createDataFrame(payloads, "payload binary"))
        .toArrow()
        .to_pylist()
    )
    assert [row["readable"] for row in rows] == [False, True] * len(corrupt_payloads)
    assert {samples.ride_avro(row) for row in rows[1::2]} == {valid_payload}


def test_nullable_string_avro_records_are_decoded_and_cast(spark):
    fields = {
        **dict.fromkeys(RIDE_COLUMNS),
        "medallion": "a",
        "surcharge": "N/A",
        "total": " 4.50",
    }
    payload = b"".join(
        b"\x00" if value is None else b"\x02" + samples.avro_text(value)
        for value in fields.values()
    )
    messages_df = spark.createDataFrame(
        [(payload,), (b"\x04" + payload[3:],)], "payload binary"
    )
    records_df = (
        decode_avro(messages_df, TEXT_RIDE, nullable=True)
        .filter("readable")
        .select(*RIDE_COLUMNS)
    )
    assert [row.asDict() for row in records_df.collect()] == [fields]
    assert tuple(
        cast_text_records(records_df).select("total", "failed_fields").first()
    ) == (4.5, 1)
