"""Measure the bytes a query shuffles, using the shuffle files written by a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_bytes(
    spark: SparkSession, query_fn: Callable[[], DataFrame]
) -> int:
    existing_files = _get_shuffle_file_sizes(spark)
    result_df = query_fn()
    assert len(result_df.toArrow())
    return sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in spark._jsc.sc().env().blockManager().getLocalDiskDirs():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes
