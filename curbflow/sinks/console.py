"""The sink protocol for streaming jobs, and a console implementation."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit


class Sink(Protocol):
    """Receives the rows of one micro-batch. `label` identifies the batch and is stable across replays."""

    def append(self, rows: DataFrame, label: str) -> object: ...


class ConsoleSink:
    """Prints every row as pipe-delimited values, fetching one partition of a micro-batch at a time."""

    def append(self, rows: DataFrame, label: str) -> None:
        values = (
            coalesce(col(f"`{name}`").cast("string"), lit("null"))
            for name in rows.columns
        )
        for (line,) in rows.select(concat_ws(" | ", *values)).toLocalIterator():
            print(f"| {line} |")
