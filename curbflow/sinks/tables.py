"""Output tables. A write's label is its idempotency key, so replayed micro-batches are skipped."""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from curbflow.folders import Folder
from curbflow.operators.joins import semi_join_null_safe, anti_join_null_safe
from curbflow.sinks.manifest import Manifest
from curbflow.sinks.records import JSON_OPTIONS

# Compaction fan-in: this many segments of one tier merge into one of the next, so a row is rewritten once per tier.
MOST_PIECES = 16

_MAX_RETAINED_LABELS = 4
_WHOLE_DAY = -1
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An unpartitioned table uses None as its only partition value.
Day = date | None


class AppendOnlyTable:
    """A plain folder of files that any program can read. Each write is committed atomically by a folder rename."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    def create(self) -> "AppendOnlyTable":
        Folder(self.spark, self.path).create()
        return self

    def has_written(self, label: str) -> bool:
        return self._folder(label).exists()

    def append(self, rows: DataFrame, label: str) -> None:
        if not self.has_written(label):
            staging_path = f"{self.path}/_pending/{uuid.uuid4().hex}"
            _conform_to_schema(rows, self.schema).write.save(
                staging_path, self.file_format
            )
            Folder(self.spark, staging_path).rename(self._folder(label))

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.create().path, self.file_format, self.schema, recursiveFileLookup=True
        )

    def read_written(self, label: str) -> DataFrame:
        return self.spark.read.load(
            self._folder(label).path, self.file_format, self.schema
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. Each micro-batch includes all new writes."""
        return self.spark.readStream.load(
            self.create().path, self.file_format, self.schema, recursiveFileLookup=True
        )

    def _folder(self, label: str) -> Folder:
        return Folder(self.spark, f"{self.path}/batch={label}")


class _Segment(NamedTuple):
    folder: str
    tier: int

    @property
    def day(self) -> Day:
        value = self.folder.partition("/")[2].partition("=")[2]
        return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


@dataclass(eq=False)
class Table:
    """A table that jobs can read back or overwrite, optionally partitioned by the DATE column `by_day`.

    A manifest tracks the active folders and the job's metadata (`notes`), committed atomically with the rows. Files
    are sorted by `sort_by` to enable data skipping. `merge` may reduce rows when their segments are compacted.
    Rows are shuffled by day before writing, unless they are already `in_time_order`.
    """

    spark: SparkSession
    path: str
    ddl: str
    by_day: str | None = None
    sort_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"
    in_time_order: bool = False

    def __post_init__(self):
        self.schema, self._manifest = StructType.fromDDL(self.ddl), Manifest(
            self.spark, self.path
        )
        self._options = JSON_OPTIONS if self.file_format == "json" else {}

    def notes(self) -> dict:
        return self._manifest.read().get("notes", {})

    def has_written(self, label: str | None) -> bool:
        return label in self._manifest.read().get("labels", {})

    def days(self) -> set[Day]:
        return {segment.day for segment in self._pieces()}

    def superseded(self) -> list[str]:
        """List folders that are no longer part of the table. Nothing is deleted, but the owner may expire them."""
        commits = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("commit=")
        ]
        written = {folder for commit in commits for folder in self._folders_of(commit)}
        return [
            f"{self.path}/{folder}"
            for folder in sorted(
                written - {segment.folder for segment in self._pieces()}
            )
        ]

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        return self._scan(
            [
                segment.folder
                for segment in self._pieces()
                if days is None or segment.day in days
            ]
        )

    def read_written(self, label: str) -> DataFrame:
        """Read the rows written under `label`. Only the most recent labels are retained."""
        return self._scan(self._manifest.read()["labels"][label])

    def append(
        self,
        rows: DataFrame,
        label: str,
        post_write_notes: Callable[[], dict] = dict,
        **notes,
    ) -> None:
        """Append rows. `post_write_notes` returns metadata known only after the write, which joins the same commit."""
        if not self.has_written(label):
            folders = self._write(rows)
            self._commit(
                [], folders, 0, label, notes | post_write_notes() if folders else notes
            )
        tier = 0
        while segments_to_merge := self._due_for_merging(tier):
            tier += 1
            self._merge_pieces(segments_to_merge, tier)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        days: Collection[Day] = (),
        **notes,
    ) -> None:
        """Overwrite the partitions present in `rows` or listed in `days`, or the whole table if unpartitioned."""
        if not self.has_written(label):
            folders = self._write(rows)
            days = {*days, *(_Segment(folder, _WHOLE_DAY).day for folder in folders)}
            self._commit(
                [segment for segment in self._pieces() if segment.day in days],
                folders,
                _WHOLE_DAY,
                label,
                notes,
            )

    def compact(self) -> None:
        """Compact each partition with appended data into a few large files."""
        if days := {
            segment.day for segment in self._pieces() if segment.tier != _WHOLE_DAY
        }:
            self._merge_pieces(
                [segment for segment in self._pieces() if segment.day in days],
                _WHOLE_DAY,
            )

    def _pieces(self) -> list[_Segment]:
        return [_Segment(*entry) for entry in self._manifest.read().get("pieces", [])]

    def _due_for_merging(self, tier: int) -> list[_Segment]:
        tier_segments = [segment for segment in self._pieces() if segment.tier == tier]
        counts_by_day = Counter(segment.day for segment in tier_segments)
        return [
            segment
            for segment in tier_segments
            if counts_by_day[segment.day] >= MOST_PIECES
        ]

    def _merge_pieces(self, pieces: list[_Segment], tier: int) -> None:
        rows = self._scan([segment.folder for segment in pieces])
        folders = self._write(self.merge(rows) if self.merge else rows, merging=True)
        if not self.merge and (count_before := rows.count()) != (
            count_after := self._scan(folders).count()
        ):
            raise RuntimeError(
                f"compacting {self.path} turned {count_before} rows into {count_after}"
            )
        self._commit(pieces, folders, tier, None, {})

    def _commit(
        self,
        removed: list[_Segment],
        folders: list[str],
        tier: int,
        label: str | None,
        notes: dict,
    ) -> None:
        labels = {
            **self._manifest.read().get("labels", {}),
            **({label: folders} if label else {}),
        }
        self._manifest.update(
            pieces=sorted(
                {
                    *self._pieces(),
                    *(_Segment(folder, tier) for folder in folders),
                }.difference(removed)
            ),
            labels=dict(list(labels.items())[-_MAX_RETAINED_LABELS:]),
            notes={**self.notes(), **notes},
        )

    def _write(self, rows: DataFrame, merging: bool = False) -> list[str]:
        rows = _conform_to_schema(rows, self.schema)
        partition_cols = [self.by_day] if self.by_day else []
        if merging and self.sort_by:
            rows = rows.repartitionByRange(*partition_cols, self.sort_by)
        elif merging or (partition_cols and not self.in_time_order):
            # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
            rows = rows.hint("rebalance", *partition_cols)
        rows = (
            rows.sortWithinPartitions(*partition_cols, self.sort_by)
            if self.sort_by
            else rows
        )
        commit = f"commit={self._manifest.version:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.save(
            f"{self.path}/{commit}",
            self.file_format,
            partitionBy=self.by_day,
            **self._options,
        )
        return self._folders_of(commit)

    def _folders_of(self, commit: str) -> list[str]:
        if not self.by_day:
            return [commit]
        return [
            f"{commit}/{name}"
            for name in Folder(self.spark, f"{self.path}/{commit}").names()
            if "=" in name
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).limit(0).select().to(self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        rows = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path, **self._options
        )
        return _conform_to_schema(rows, self.schema)


class KeyedTable(Table):
    """A merge-on-read table that stores changes and returns each key's latest row. Keys must not change partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **options
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, _removed boolean, _version bigint",
            merge=self._latest,
            **options,
        )
        self.key, self.columns = list(key), self.schema.names[:-2]

    def read(
        self,
        days: Collection[Day] | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with `matching` on a subset of the key columns.

        `where` is pushed down to the scan, so once it is true for a key it must remain true in later versions.
        """
        versions = (
            super().read(days) if where is None else super().read(days).filter(where)
        )
        versions = (
            versions if matching is None else semi_join_null_safe(versions, matching)
        )
        versions = (
            self._latest(versions)
            if len(self._pieces()) > len(self.days())
            else versions
        )
        return versions.filter("NOT _removed").select(*self.columns)

    def append(self, rows: DataFrame, label: str, **notes) -> None:
        """Upsert rows by key."""
        self._append_versions(rows.withColumn("_removed", lit(False)), label, notes)

    def exchange(
        self, old_rows: DataFrame, new_rows: DataFrame, label: str, **notes
    ) -> None:
        """Replace the stored `old_rows` with `new_rows`, writing only changed rows and tombstones for deleted keys."""
        upserts = anti_join_null_safe(
            new_rows.select(*self.columns), old_rows
        ).withColumn("_removed", lit(False))
        tombstones = anti_join_null_safe(
            old_rows, new_rows.select(*self.key)
        ).withColumn("_removed", lit(True))
        self._append_versions(upserts.unionByName(tombstones), label, notes)

    def _append_versions(self, rows: DataFrame, label: str, notes: dict) -> None:
        if not self.has_written(label):
            super().append(
                rows.withColumn("_version", lit(self._manifest.version)), label, **notes
            )

    def _latest(self, versions: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.schema.names if name not in self.key))
        return (
            versions.groupBy(*self.key)
            .agg(max_by(values, "_version").alias("_row"))
            .select(*self.key, "_row.*")
        )


def publish_table(rows: DataFrame, path: str, by_day: str | None = None) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back. The latest `commit=` folder is a full snapshot."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable().toDDL(), by_day)
    table.replace(rows, days=table.days())
    return table.read()


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform rows to the schema. Select first so a missing column fails, as `to` would fill it with nulls."""
    return rows.select(*(f"`{name}`" for name in schema.names)).to(schema)
