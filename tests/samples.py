"""Input table builders for tests. All rides, IDs and corrupt messages are synthetic."""

import json
import math
import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curbflow.schemas import COMPACT_RIDE, METER_RIDE, RIDE, RIDE_COLUMNS, is_text
from curbflow.sources.tables import TABLE_SCHEMAS, table_path

NAN, INF = math.nan, math.inf
EPOCH = datetime(1970, 1, 1)
START = datetime(2024, 3, 9, 23, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us"),
    "string": pa.string(),
    "binary": pa.binary(),
    "float": pa.float32(),
}
SCHEMAS = {
    table: pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))]
    )
    for table, ddl in TABLE_SCHEMAS.items()
}

_EDGE_CASE_VALUES = {
    "medallion": [None, "", "abc", " " + "A" * 32, "Ä" * 32, "B" * 32 + "\n"],
    "licenseid": [None, "", "abc", "\U0001f695", "Ａ"],
    "pickuptime": [
        *(None, "", "2024-02-30 10:00:00", "2024-03-09T23:40:00"),
        *("2000-01-01 00:00:00", "1969-12-31 23:59:58"),
    ],
    "dropofftime": [
        None,
        "2024-03-09 24:00:00",
        "2024-3-9 23:40:00",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
    ],
    "trip_time_in_secs": [None, 0, -5, 12, 2**40],
    "trip_distance": [None, NAN, INF, 0.0, 1e9],
    "pickuplon": [None, NAN, -INF, 0.0, 73.98, -74.05, -73.7, -74.0499, -73.7001, 1e30],
    "pickuplat": [None, NAN, INF, 0.0, 40.5, 41.0, -1e9],
    "dropofflon": [None, NAN, INF, 0.0, 73.98, -74.05, -73.7, -74.0499, -73.7001],
    "dropofflat": [None, NAN, -INF, 0.0, 40.5, 41.0, 41.1, 40.5001],
    "payment_type": [None, "", " crd ", "Csh", "CRD\xa0", "cſh", "NOC"],
    "fare_amount": [None, NAN, INF, 0.0, -4.0, 900.0],
    "tip_amount": [None, NAN, -1.0, INF],
    "total": [None, NAN, INF, -INF, 0.0, -7.5],
}

_NON_OBJECT_PAYLOADS = [
    None,
    "",
    "  ",
    "\t\n",
    "\x01 ",
    "\xa0",
    "ping",
    "17",
    "null",
    '"value"',
    '[{"value":1}]',
    '{"value":',
]
_TIMESTAMP_STRINGS = [
    "2024-03-10T02:30:00Z",
    "2024-03-09T23:59:59.999Z",
    "2024-03-10T02:00:00.5Z",
    "2024-02-30T00:00:00Z",
    None,
]
_SCHEMA_MISMATCH_PAYLOADS = [
    "{}",
    '{"total":"4.5","dropOffLon":[],"dropOffLat":true,"medallion":7}',
    '{"Total":1,"x":{"total":2}}',
]


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(" ", "seconds")


def ride(offset: int, pickup_s: int = 0, secs: int = 600, **changes) -> dict:
    """Build a valid ride that starts `pickup_s` seconds after `START`, then apply the overrides in `changes`."""
    pickup = START + timedelta(seconds=pickup_s)
    dropoff = pickup + timedelta(seconds=secs)
    values = (
        "A" * 32,
        "B" * 32,
        format_timestamp(pickup),
        format_timestamp(dropoff),
        secs,
        2.0,
        -73.98,
        40.75,
        -73.97,
        40.76,
        "CRD",
    )
    fields = dict(zip(RIDE_COLUMNS, (*values, 8.0, 0.5, 0.5, 1.0, 0.0, 10.0)))
    return {
        "msg_offset": offset,
        "arrived_at": dropoff + timedelta(seconds=1),
        **fields,
        **changes,
    }


def generate_edge_case_rides(count: int = 1500, seed: int = 1) -> list[dict]:
    """Generate skewed rides with ties, duplicates and edge-case values.

    A third share one medallion, and most fall within a few city blocks and hours.
    """
    rng = random.Random(seed)
    rides = []
    for index in range(count):
        offset = (index - 20) * 7_000_000 + rng.randrange(1000)
        micros = rng.choice([0, rng.randrange(10**10)])
        arrived_at = START + timedelta(hours=index // 100 * 5, microseconds=micros)
        if rides and rng.random() < 0.2:
            duplicate = {
                **rng.choice([rides[0], rng.choice(rides)]),
                "msg_offset": offset,
                "arrived_at": arrived_at,
            }
            rides.append(
                {**duplicate, "total": 33.0} if rng.random() < 0.2 else duplicate
            )
            continue
        stddev = rng.choice([0.002, 0.002, 0.01])
        lons, lats = (
            [round(centre + rng.gauss(0, stddev), rng.choice([3, 6])) for _ in range(2)]
            for centre in (-73.98, 40.75)
        )
        pickup_s = rng.choice(
            [index * 2, rng.randrange(60) * 60, rng.randrange(-70, 2) * 3600]
        )
        row = ride(
            offset,
            pickup_s,
            secs=rng.choice([0, -120, 60, 300, 600, rng.randrange(1, 900)]),
            arrived_at=arrived_at,
            medallion=f"{rng.choice([0, rng.randrange(6), rng.randrange(120)]):032X}",
            licenseid=f"{rng.choice([0, rng.randrange(5), rng.randrange(300)]):032X}",
            trip_distance=rng.randrange(1, 40) / 4,
            fare_amount=rng.choice([8.0, 8.0, 9.5, 30.0]),
            **dict(
                zip(("pickuplon", "dropofflon", "pickuplat", "dropofflat"), lons + lats)
            ),
        )
        if rng.random() < 0.02:
            row["pickuptime"] = format_timestamp(
                START + timedelta(seconds=pickup_s - rng.choice([86400, 86340, 200000]))
            )
        if rng.random() < 0.05:
            row.update(pickuplon=0.0, pickuplat=0.0)
        if index:
            row.update(
                {
                    name: rng.choice(values)
                    for name, values in _EDGE_CASE_VALUES.items()
                    if rng.random() < 0.03
                }
            )
        rides.append(row)
    return rides


def _is_serializable(value) -> bool:
    return value is not None and not (
        isinstance(value, float) and not math.isfinite(value)
    )


def ride_json(row: dict) -> str:
    return json.dumps(
        {
            name: row[name.lower()]
            for name in RIDE.names
            if _is_serializable(row[name.lower()])
        }
    )


def ride_line(row: dict) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]).strip("\n") for name in RIDE_COLUMNS
    )


def compact_json(row: dict) -> str:
    fields = json.loads(ride_json(row))
    for name in ("pickUpTime", "dropOffTime"):
        if fields.get(name, "").startswith("2024-03") and fields[name][10:13] not in (
            "T23",
            " 24",
        ):
            fields[name] = (datetime.fromisoformat(fields[name]) - EPOCH) // timedelta(
                milliseconds=1
            )
    return json.dumps(
        {name: fields[name] for name in COMPACT_RIDE.names if name in fields}
    )


def avro_integer(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = b""
    while zigzag > 0x7F:
        encoded += bytes([zigzag & 0x7F | 0x80])
        zigzag >>= 7
    return encoded + bytes([zigzag])


def avro_text(text: str) -> bytes:
    return avro_integer(len(text.encode())) + text.encode()


def ride_avro(row: dict) -> bytes:
    encoders = {
        "string": avro_text,
        "int": avro_integer,
        "float": struct.Struct("<f").pack,
    }
    values = [(field, row[field.name.lower()]) for field in METER_RIDE]
    return b"".join(
        encoders[f.dataType.simpleString()](value or ("" if is_text(f) else 0))
        for f, value in values
    )


def encode_string_avro_record(**fields: str | None) -> bytes:
    return b"".join(
        b"\0" if fields.get(name) is None else b"\2" + avro_text(fields[name])
        for name in RIDE_COLUMNS
    )


def make_partitioned_message(
    partition: int, offset: int, payload: bytes | None = None, secs: int = 0
) -> dict:
    arrived_at = START + timedelta(seconds=secs)
    return {
        "partition_id": partition,
        "partition_offset": offset,
        "arrived_at": arrived_at,
        "payload": payload,
    }


def messages(payloads: list, first_offset: int = 0, secs_apart: int = 1) -> list[dict]:
    return [
        {
            "msg_offset": offset,
            "arrived_at": START + timedelta(seconds=offset * secs_apart),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def write_rows(path: Path | str, table: str, rows: list[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        write_rows(table_path(str(folder), table), table, rows)
    return str(folder)


def read_rows(data_dir: str, table: str = "taxi_rides") -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def write_edge_case_tables(folder: Path) -> str:
    """Write all input tables from the same edge-case rides so that the feeds overlap."""
    rng = random.Random(2)
    rides = generate_edge_case_rides()

    def inject_malformed(payloads: list) -> list:
        return [
            rng.choice(_NON_OBJECT_PAYLOADS) if rng.random() < 0.1 else payload
            for payload in payloads
        ]

    lines = [
        *map(ride_line, rides[100:500]),
        None,
        "",
        " \t",
        ",".join(RIDE.names),
        "a;b",
        "," * 16,
        "," * 17,
    ]
    csv_rows = [
        {"file_name": f"depot_{n % 3}.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    string_rows = [
        {name: None if row[name] is None else str(row[name]) for name in RIDE_COLUMNS}
        for row in rides[300:600]
    ]
    for row, text in zip(
        string_rows,
        [
            " 4.50 ",
            "$4.50",
            "4,50",
            "+4.5e0",
            "",
            "9" * 45,
            "4.5f",
            "0x1p3",
            "٤",
            "120.0",
        ],
    ):
        row.update(total=text, trip_time_in_secs=text)
    areas = [
        {},
        *({"Area": area} for area in (7, 7, -251, 8252892, None, 4.5, "7", 2**31)),
    ]
    enriched = [
        {
            "medallion": row["medallion"],
            "TimeStamp": rng.choice(_TIMESTAMP_STRINGS),
            **rng.choice(areas),
        }
        for row in rides
    ]
    enriched_messages = messages(inject_malformed([*map(json.dumps, enriched[:300])]))
    envelopes = [
        '{"value":{"a":1}}',
        '{"value":null}',
        '{"Value":1}',
        '{"m":{"value":1}}',
        '{"\\u0076alue":2}',
        "{}",
    ]
    compact = [
        text and text.encode() or None
        for text in inject_malformed(
            [*map(compact_json, rides[:300]), *_SCHEMA_MISMATCH_PAYLOADS]
        )
    ]
    partitioned_messages = [
        make_partitioned_message(
            partition,
            first_offset + n,
            rng.choice([None, b"", encode_string_avro_record(**string_rows[n])]),
            n + rng.randrange(9),
        )
        for partition, (first_offset, count) in enumerate(
            [(2**33, 300), (0, 40), (-3, 40), (7, 1)]
        )
        for n in range(count)
        if n % 17 != 5
    ]
    partitioned_messages += partitioned_messages[::9] + partitioned_messages[:1] * 100
    rng.shuffle(partitioned_messages)
    return write_tables(
        folder,
        text_avro_messages=partitioned_messages,
        taxi_rides=rides,
        raw_messages=messages(
            inject_malformed([*map(ride_json, rides[:400])])
            + _SCHEMA_MISMATCH_PAYLOADS,
            secs_apart=7,
        ),
        ride_csv_lines=csv_rows + csv_rows[:40] + csv_rows[-7:] + csv_rows[:1] * 200,
        string_records=string_rows + string_rows[:20],
        compact_messages=messages(
            [*compact, b'{"medallion":"\xff"}', b""], secs_apart=10
        ),
        avro_messages=messages([*map(ride_avro, rides[:50]), None, b""]),
        envelope_messages=messages(envelopes + _NON_OBJECT_PAYLOADS),
        enriched_messages=enriched_messages
        + enriched_messages[:60]
        + enriched_messages[:1] * 150,
    )
