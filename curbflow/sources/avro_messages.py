"""Decode Avro messages, each a single headerless record, into typed rows.

`from_avro` needs a package that Spark does not bundle, and it ignores trailing bytes after a record.
Flat records are simple enough to decode a whole Arrow batch at a time, field by field.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from curbflow.functions.columns import evaluate_once
from curbflow.schemas import METER_RIDE, is_text

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Cursors:
    """Tracks a read position for each message in a batch. A cursor stops advancing once it hits malformed data."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self.bytes = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(4, np.uint8)]
        )
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.intact = np.ones(len(payloads), bool)

    def _advance(self, num_bytes: np.ndarray | int) -> np.ndarray:
        """Advance each cursor by `num_bytes` and return the previous positions."""
        start = self.position
        self.intact &= (num_bytes >= 0) & (num_bytes <= self.end - start)
        self.position = start + np.where(self.intact, num_bytes, 0)
        return start

    def integers(self, present: np.ndarray, bits: int) -> np.ndarray:
        """Decode one zigzag varint from each message where `present` is true."""
        zigzag = np.zeros(len(present), np.uint64)
        has_more = present & self.intact
        for shift in range(0, bits, 7):
            byte = np.where(
                has_more, self.bytes[self._advance(has_more.astype(np.int64))], 0
            )
            if bits - shift < 7:
                self.intact &= byte < 1 << (bits - shift)
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            has_more = (byte > 0x7F) & self.intact
            if not has_more.any():
                break
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def field(self, dtype: str, nullable: bool) -> pa.Array:
        present = np.ones(len(self.intact), bool)
        if nullable:
            union_index = self.integers(present, 32)
            self.intact &= (union_index == 0) | (union_index == 1)
            present = union_index == 1
        if dtype == "int":
            return pa.array(self.integers(present, 32).astype(np.int32), mask=~present)
        if dtype == "float":
            float_bytes = self.bytes[self._advance(4 * present)[:, None] + np.arange(4)]
            return pa.array(float_bytes.view("<f4").ravel(), mask=~present)
        start = self._advance(self.integers(present, 64))
        offsets = np.append(
            np.column_stack([start, self.position]).ravel(), len(self.bytes)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes)]
        strings_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return strings_and_gaps.take(
            pa.array(2 * np.arange(len(start)), mask=~present)
        ).cast(pa.binary())


def decode_avro(
    messages: DataFrame, schema: StructType = METER_RIDE, nullable: bool = False
) -> DataFrame:
    """Decode messages, adding a `readable` flag and one lower-case column per field (null if unreadable).

    A message is readable if its binary `payload` is exactly one record of the schema and all strings are
    valid UTF-8. Fields are strings, ints or floats; with `nullable`, each is a union with null first.
    """
    dtypes = {
        field.name.lower(): (
            "binary" if is_text(field) else field.dataType.simpleString()
        )
        for field in schema
    }
    if unsupported := set(dtypes.values()) - {"binary", "int", "float"}:
        raise ValueError(f"cannot decode Avro fields of type {sorted(unsupported)}")

    @arrow_udf(
        ", ".join(
            f"{name} {dtype}" for name, dtype in {**dtypes, "whole": "boolean"}.items()
        )
    )
    def decode_fields(payloads: pa.Array) -> pa.Array:
        cursors = _Cursors(payloads)
        columns = [cursors.field(dtype, nullable) for dtype in dtypes.values()]
        fully_decoded = pa.array(cursors.intact & (cursors.position == cursors.end))
        return pa.StructArray.from_arrays([*columns, fully_decoded], [*dtypes, "whole"])

    values = {
        name: f"string(_record.{name})" if dtype == "binary" else f"_record.{name}"
        for name, dtype in dtypes.items()
    }
    utf8_checks = [
        f"is_valid_utf8({values[name]}) IS NOT FALSE"
        for name, dtype in dtypes.items()
        if dtype == "binary"
    ]
    return (
        messages.withColumn("_record", decode_fields("payload"))
        .withColumn(
            "readable",
            evaluate_once(expr(" AND ".join(["_record.whole", *utf8_checks]))),
        )
        .selectExpr(
            *messages.columns,
            "readable",
            *(
                f"CASE WHEN readable THEN {value} END AS {name}"
                for name, value in values.items()
            ),
        )
    )
