"""Test harness that feeds input to streaming jobs in batches, restarting the job between runs."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curbflow.sinks.tables import AppendOnlyTable, Table
from curbflow.sources.tables import stream_table, table_path
from tests import samples


class StreamHarness:
    """Writes rows to the input tables in a folder and creates a new job instance for each run."""

    def __init__(self, spark, folder: Path, job_class, inputs=("taxi_rides",)):
        self.spark = spark
        self.folder = folder
        self.job_class = job_class
        self.inputs = inputs
        self.instalments = 0

    def deliver(self, rows: list[dict], table: str | None = None) -> None:
        self.instalments += 1
        table = table or self.inputs[0]
        samples.write_rows(
            f"{table_path(str(self.folder), table)}/{self.instalments}.parquet",
            table,
            rows,
        )

    def job(self, job_class=None):
        return (job_class or self.job_class)(self.spark, str(self.folder / "job"))

    def streams(self) -> list:
        return [
            stream_table(self.spark, str(self.folder), name) for name in self.inputs
        ]

    def run(self, job_class=None):
        return self.job(job_class).drain(*self.streams())

    def after(self, *rows: dict) -> list[dict]:
        self.deliver(list(rows))
        return self.run().toArrow().to_pylist()

    def run_into_failure(self, monkeypatch) -> None:
        """Simulate a crash right after the job's first write, before Spark commits the micro-batch."""

        def inject_failure(append):
            def append_and_fail(*args, **kwargs):
                append(*args, **kwargs)
                raise OSError("the machine is gone")

            return append_and_fail

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the machine is gone"
        ):
            for table_class in (AppendOnlyTable, Table):
                patch.setattr(table_class, "append", inject_failure(table_class.append))
            self.run()
