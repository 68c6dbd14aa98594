"""Tests for Avro encoding and decoding and for JSON Lines directories. All corrupt messages are synthetic."""

import json
import math
import struct
from collections import Counter

import numpy as np

from curbflow.cli import main
from curbflow.plans.avro import decode_text_avro_rides, publish_rides_as_avro
from curbflow.plans.partitions import merge_topic_partitions
from curbflow.schemas import METER_RIDE, RIDE, RIDE_COLUMNS
from curbflow.streaming.avro_bridge import AvroBridge
from tests import samples
from tests.feeds import StreamHarness


def test_published_avro_matches_reference_encoder(spark, odd_data, tmp_path):
    boundary_values = [0, -1, 63, 64, -65, 2**31 - 1, -(2**31), 2**31]
    (noncanonical_nan,) = struct.unpack(">f", bytes.fromhex("ffc00001"))
    rides = samples.read_rows(odd_data) + [
        samples.ride(
            10**15 + n,
            trip_time_in_secs=secs,
            medallion="é" * 9000 * n,
            total=noncanonical_nan,
            tip_amount=-0.0,
        )
        for n, secs in enumerate(boundary_values)
    ]
    encoders = {
        "string": lambda text: samples.avro_text(text or ""),
        "int": lambda number: samples.avro_integer(number or 0),
        "float": lambda number: (
            b"\0\0\xc0\x7f"
            if number is None or math.isnan(number)
            else struct.pack("<f", number)
        ),
    }
    expected = {
        ride["msg_offset"]: (
            b"".join(
                encoders[field.dataType.simpleString()](ride[field.name.lower()])
                for field in METER_RIDE
            ).hex(),
            sum(ride[name] is None for name in RIDE_COLUMNS),
        )
        for ride in rides
        if (ride["trip_time_in_secs"] or 0) < 2**31
    }
    published_rows = publish_rides_as_avro(
        spark, samples.write_tables(tmp_path, taxi_rides=rides), str(tmp_path)
    ).collect()
    assert {
        offset: (payload.lower(), filled_count)
        for offset, payload, filled_count in published_rows
    } == expected
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == len(rides) - len(published_rows)
        > 1
    )


def test_bridge_publishes_each_ride_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    valid_payload = samples.ride_avro(
        samples.ride(
            0, medallion="", total=samples.NAN, tip_amount=samples.INF, surcharge=1e-40
        )
    )
    harness = StreamHarness(spark, tmp_path, AvroBridge, ["avro_messages"])
    harness.after(*samples.messages([valid_payload, valid_payload[:-1], None]))
    harness.deliver(
        samples.messages([valid_payload, valid_payload + b"\xff"], first_offset=3)
    )
    harness.run_into_failure(monkeypatch)
    rides = (
        harness.run()
        .select("medallion", "total", "tip_amount", "surcharge", "trip_time_in_secs")
        .collect()
    )
    assert rides == [("", None, None, np.float32(1e-40), 600)] * 2
    assert list(json.loads(harness.job().topic.read().first().payload)) == RIDE.names
    assert dict(
        harness.job().quarantine.read().select("msg_offset", "payload").collect()
    ) == {
        1: valid_payload[:-1],
        2: None,
        4: valid_payload + b"\xff",
    }

    source_path = f"{tmp_path}/avro_messages.parquet"
    main(
        [
            "bridge",
            source_path,
            f"jsonl:{tmp_path}/lines",
            "--folder",
            f"{tmp_path}/command",
            "--drain",
        ],
        spark,
    )
    assert (
        spark.read.json(f"{tmp_path}/lines").filter("trip_time_in_secs = 600").count()
        == 2
    )


def test_text_avro_is_deduplicated_and_cast_or_quarantined(spark, tmp_path):
    valid_payload = samples.encode_string_avro_record(
        medallion="",
        trip_time_in_secs=" +7\t",
        total="4,50",
        tip_amount="1e39",
        surcharge="5e-1",
    )
    corrupt_payloads = [None, b"", valid_payload[:-1], valid_payload + b"\0"]
    corrupt_payloads += [
        first_field + valid_payload[2:]
        for first_field in (b"\x04\x00", b"\x02\x01", b"\x02\x02\xff")
    ]
    messages = [
        samples.make_partitioned_message(n % 2, n // 2, payload)
        for n, payload in enumerate([valid_payload, valid_payload, *corrupt_payloads])
    ]
    data_dir = samples.write_tables(tmp_path, text_avro_messages=messages + messages)
    rows = (
        decode_text_avro_rides(spark, data_dir, str(tmp_path))
        .drop("partition_id", "partition_offset")
        .collect()
    )
    row_counts = Counter(
        tuple(
            (name, value) for name, value in row.asDict().items() if value is not None
        )
        for row in rows
    )
    expected_row = (
        ("decoded", True),
        ("medallion", ""),
        ("trip_time_in_secs", 7),
        ("surcharge", 0.5),
        ("failed_fields", 2),
    )
    assert row_counts == {expected_row: 2, (("decoded", False),): len(corrupt_payloads)}
    assert Counter(
        row.payload
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ) == Counter(corrupt_payloads)
