"""Explicit schemas for ride records. The library never uses schema inference.

Field names are spelled as they appear in JSON; table columns use the same names in lower case.
"""

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _override_types(schema: StructType, **overrides: DataType) -> StructType:
    return _record(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, for readers that need a subset."""
    return StructType([schema[name] for name in names])


def column_names(schema: StructType) -> list[str]:
    """Return the lower-case table column names for a schema."""
    return [name.lower() for name in schema.names]


def column_ddl(schema: StructType) -> str:
    """Return a schema as a DDL string with lower-case column names."""
    return ", ".join(
        f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema
    )


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


RIDE = _record(
    medallion=StringType(),
    licenseId=StringType(),
    pickUpTime=StringType(),
    dropOffTime=StringType(),
    trip_time_in_secs=LongType(),
    trip_distance=FloatType(),
    pickUpLon=FloatType(),
    pickUpLat=FloatType(),
    dropOffLon=FloatType(),
    dropOffLat=FloatType(),
    payment_type=StringType(),
    fare_amount=FloatType(),
    surcharge=FloatType(),
    mta_tax=FloatType(),
    tip_amount=FloatType(),
    tolls_amount=FloatType(),
    total=FloatType(),
)

# CSV and Avro publishers send the metered duration as a 32-bit integer.
METER_RIDE = _override_types(RIDE, trip_time_in_secs=IntegerType())

TEXT_RIDE = _record(**dict.fromkeys(RIDE.names, StringType()))

# Both times are epoch milliseconds.
COMPACT_RIDE = _record(
    medallion=StringType(),
    licenseId=StringType(),
    pickUpTime=LongType(),
    dropOffTime=LongType(),
    pickUpLon=FloatType(),
    pickUpLat=FloatType(),
    dropOffLon=FloatType(),
    dropOffLat=FloatType(),
    total=FloatType(),
)

STAMPED = _record(medallion=StringType(), TimeStamp=TimestampType())
ENRICHED = _record(
    medallion=StringType(), TimeStamp=TimestampType(), Area=IntegerType()
)

# An enriched record with lineage fields: the source message offset and the run that wrote it.
TRACED = StructType([*_record(msg_offset=LongType(), run_no=IntegerType()), *ENRICHED])

RIDE_COLUMNS = column_names(RIDE)
COMPACT_COLUMNS = column_names(COMPACT_RIDE)
