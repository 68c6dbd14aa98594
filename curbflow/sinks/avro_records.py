"""Encode rows as headerless Avro records using Arrow, since `to_avro` needs a package that Spark does not bundle."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Substitutes for null, which a schema without unions cannot represent.
_NULL_DEFAULTS = {"string": "", "int": 0, "float": math.nan}


def encode_avro_record(schema: StructType) -> Column:
    """Encode the schema's string, int and float fields, read from lower-case columns, as a headerless Avro record."""
    dtypes = {field.name.lower(): field.dataType.simpleString() for field in schema}
    if unsupported := set(dtypes.values()) - set(_NULL_DEFAULTS):
        raise ValueError(f"cannot encode Avro fields of type {sorted(unsupported)}")

    @arrow_udf("binary")
    def encode(records: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            *(part for values in records.flatten() for part in _encode_values(values)),
            b"",
        )

    values = (
        coalesce(col(name), lit(_NULL_DEFAULTS[dtype])).try_cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    )
    return encode(struct(*values))


def _encode_values(values: pa.Array) -> list[pa.Array]:
    if pa.types.is_integer(values.type):
        return [_encode_zigzag_varints(values.to_numpy())]
    if pa.types.is_floating(values.type):
        numbers = values.to_numpy()
        canonical_floats = np.where(
            np.isnan(numbers), np.float32("nan"), numbers
        ).astype("<f4")
        return [
            _build_binary_array(
                canonical_floats.view(np.uint8), np.full(len(values), 4)
            )
        ]
    return [
        _encode_zigzag_varints(pc.binary_length(values).to_numpy()),
        values.cast(pa.binary()),
    ]


def _encode_zigzag_varints(numbers: np.ndarray) -> pa.Array:
    """Encode integers as zigzag varints: seven data bits per byte, with the high bit as the continuation flag."""
    numbers = numbers.astype(np.int64)
    shifted = (numbers << 1 ^ numbers >> 63)[:, None] >> np.arange(0, 35, 7)
    byte_mask = (shifted > 0) | (np.arange(5) == 0)
    return _build_binary_array(
        (shifted & 0x7F | (shifted > 0x7F) << 7)[byte_mask].astype(np.uint8),
        byte_mask.sum(axis=1),
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
