"""Readers for input tables stored at `<data_dir>/<name>.parquet`, as a single Parquet file or a directory."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from curbflow.folders import Folder
from curbflow.schemas import RIDE, TEXT_RIDE, column_ddl

# Logs store arrival times as timezone-naive UTC; declaring TIMESTAMP reads them as UTC instants.
LOG_HEADER_SCHEMA = "msg_offset bigint, arrived_at timestamp"
TEXT_LOG_SCHEMA = f"{LOG_HEADER_SCHEMA}, payload string"
BINARY_LOG_SCHEMA = f"{LOG_HEADER_SCHEMA}, payload binary"
PARTITIONED_LOG_SCHEMA = (
    "partition_id bigint, partition_offset bigint, arrived_at timestamp, payload binary"
)
MESSAGE_KEY = ["partition_id", "partition_offset"]
LINE_LOG_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "taxi_rides": f"{LOG_HEADER_SCHEMA}, {column_ddl(RIDE)}",
    "raw_messages": TEXT_LOG_SCHEMA,
    "envelope_messages": TEXT_LOG_SCHEMA,
    "enriched_messages": TEXT_LOG_SCHEMA,
    "compact_messages": BINARY_LOG_SCHEMA,
    "avro_messages": BINARY_LOG_SCHEMA,
    "text_avro_messages": PARTITIONED_LOG_SCHEMA,
    "ride_csv_lines": LINE_LOG_SCHEMA,
    "string_records": column_ddl(TEXT_RIDE),
}

BATCH_BYTES_SETTING = "spark.curbflow.maxBytesPerTrigger"

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SORTABLE_SPLIT = "16m"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed ride table, which has one row per message delivery."""
    return read_table(spark, data_dir, "taxi_rides")


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input partition size so tasks can sort in memory, where rows take 10x their on-disk size."""
    previous_split_size = spark.conf.get(_SPLIT_SETTING)
    spark.conf.set(_SPLIT_SETTING, _SORTABLE_SPLIT)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, previous_split_size)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a single Parquet file or a directory of incoming files."""
    if Folder(spark, path).file_size() is not None:
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return build_file_stream_reader(spark).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that accepts files of any age; Spark's default `maxFileAge` is one week.

    Set `spark.curbflow.maxBytesPerTrigger` to split a backlog across several micro-batches, oldest
    file first. Jobs that depend on stream order fail if the files were not written in offset order.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )
