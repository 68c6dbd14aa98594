"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared `spark.checkpoint.dir` folder, in a per-application sub-folder
that is deleted when the application exits. Loops and pipelines clean up their tables earlier with
`RollingMaterializer` and `temporary_tables`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curbflow.folders import Folder

_run_folders: dict[str, str] = {}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local mode falls back to a temporary folder if none is configured."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = _create_run_folder(spark, tempfile.gettempdir())
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _run_folders:
        _run_folders[checkpoint_folder] = _create_run_folder(spark, checkpoint_folder)
    return f"{_run_folders[checkpoint_folder]}/{prefix}-{uuid.uuid4().hex}"


def _create_run_folder(spark: SparkSession, parent: str) -> str:
    run_folder = Folder(spark, f"{parent}/curbflow-{uuid.uuid4().hex}")
    run_folder.create_temporary()
    return run_folder.path


def resolve_job_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the job's output folder, defaulting to a scratch path that lasts for this run only."""
    return folder.rstrip("/") if folder else new_scratch_path(spark, "job")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back, so downstream queries get accurate sizes and column pruning."""
    materialized, folder = _write_scratch_table(rows)
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return materialized


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables `materialize` wrote in this block. Use a `RollingMaterializer` to keep a result."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class RollingMaterializer:
    """Materializes tables that each replace the previous one, so a loop stores at most two at a time."""

    def __init__(self):
        self._latest: Folder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous table. `rows` may safely read from that table."""
        materialized, folder = _write_scratch_table(rows)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized


def _write_scratch_table(rows: DataFrame) -> tuple[DataFrame, Folder]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), Folder(spark, path)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint the state of a loop. This is cheaper than `materialize` for small DataFrames."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across actions in this block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
