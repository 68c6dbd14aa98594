from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from curbflow.folders import Folder
from curbflow.functions.times import processing_time
from curbflow.schemas import ENRICHED
from curbflow.sinks import tables
from curbflow.sinks.manifest import Manifest
from curbflow.sinks.records import SinkSchemaMismatchError, encode_json_record
from curbflow.sinks.tables import AppendOnlyTable, KeyedTable, Table, publish_table

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
DATED = "n int, day date"
KEYED = "key string, n int"


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("kind", [AppendOnlyTable, Table])
def test_append_is_idempotent_across_writers(spark, tmp_path, kind):
    for label, value in (("a", 1), ("b", 2), ("a", 3)):
        kind(spark, str(tmp_path), "n int").append(
            spark.createDataFrame([(value,)], "n int"), label
        )
    assert collect_sorted_rows(kind(spark, str(tmp_path), "n int").read()) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("kind", [AppendOnlyTable, Table])
def test_failed_append_leaves_no_rows_and_can_be_retried(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.append(spark.range(100).filter("assert_true(id < 99) IS NULL"), "a")
    assert table.read().isEmpty()
    table.append(spark.range(2), "a")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("id")) == [
        (0,),
        (1,),
    ]


def test_replace_overwrites_only_written_or_specified_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), DATED, by_day="day")
    reader = Table(spark, str(tmp_path), DATED, by_day="day")
    table.append(
        spark.createDataFrame([(1, MONDAY), (2, TUESDAY), (3, None)], DATED), "a"
    )
    assert collect_sorted_rows(reader.read([None, TUESDAY])) == [
        (2, TUESDAY),
        (3, None),
    ]
    table.replace(spark.createDataFrame([(4, MONDAY)], DATED), days=[None])
    assert collect_sorted_rows(reader.read()) == [(2, TUESDAY), (4, MONDAY)]
    assert len(table.superseded()) == 2 and all(
        Path(folder).exists() for folder in table.superseded()
    )


def test_republishing_drops_stale_partitions(spark, tmp_path):
    publish_table(spark.createDataFrame([(1, MONDAY)], DATED), str(tmp_path), "day")
    published_df = publish_table(
        spark.createDataFrame([(2, TUESDAY)], DATED), str(tmp_path), "day"
    )
    latest_commit_df = spark.read.parquet(str(max(tmp_path.glob("commit=*"))))
    assert (
        collect_sorted_rows(published_df)
        == collect_sorted_rows(latest_commit_df)
        == [(2, TUESDAY)]
    )


def test_compaction_merges_files_and_preserves_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), DATED, by_day="day")
    for label in "abc":
        table.append(spark.createDataFrame([(1, MONDAY), (2, None)], DATED), label)
    rows_before = collect_sorted_rows(table.read())
    assert len(table.read().inputFiles()) == 6
    table.compact()
    files = sorted(table.read().inputFiles())
    table.compact()
    assert len(files) == 2 and sorted(table.read().inputFiles()) == files
    assert collect_sorted_rows(table.read()) == rows_before


def test_compaction_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(3), "a")
    original_write = table._write
    monkeypatch.setattr(
        table, "_write", lambda df, **options: original_write(df.limit(2), **options)
    )
    with pytest.raises(RuntimeError, match="turned 3 rows into 2"):
        table.compact()
    assert table.read().count() == 3


def test_compaction_applies_merge_function(spark, tmp_path):
    max_n = F.max("n").alias("n")
    table = Table(
        spark,
        str(tmp_path),
        DATED,
        "day",
        merge=lambda df: df.groupBy("day").agg(max_n),
    )
    table.append(spark.createDataFrame([(2, MONDAY)], DATED), "a")
    table.append(spark.createDataFrame([(1, MONDAY), (3, None)], DATED), "b")
    table.compact()
    assert collect_sorted_rows(Table(spark, str(tmp_path), DATED, "day").read()) == [
        (2, MONDAY),
        (3, None),
    ]


def test_manifest_finds_latest_version_without_listing_and_rejects_stale_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    writer = Manifest(spark, str(tmp_path))
    for version in range(1, 20):
        writer.update(n=version)
        assert Manifest(spark, str(tmp_path)).read() == {"n": version}
    Manifest(spark, str(tmp_path)).update(n=0)
    with pytest.raises(OSError, match="could not rename"):
        writer.update(n=20)


def test_keyed_table_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_PIECES", 3)
    table = KeyedTable(spark, str(tmp_path), KEYED, ["key"])
    table.append(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], KEYED), "first")
    table.append(spark.createDataFrame([("a", None), (None, 2)], KEYED), "second")
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 1), (None, 2)]
    assert collect_sorted_rows(
        table.read(matching=spark.createDataFrame([(None,)], "key string"))
    ) == [(None, 2)]

    table.exchange(
        table.read(),
        spark.createDataFrame([("a", None), ("c", 3), (None, 4)], KEYED),
        "third",
    )
    assert {row.key for row in table.read_written("third").collect()} == {
        "b",
        "c",
        None,
    }
    assert len(table.superseded()) == 3
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), KEYED, ["key"]).read()
    ) == [("a", None), ("c", 3), (None, 4)]


def test_json_record_maps_columns_by_position_and_includes_nulls(spark):
    df = spark.createDataFrame([(None, 7)], "taxi string, cell int")
    record = encode_json_record(
        df,
        [col("taxi"), processing_time(datetime(2024, 3, 10, 2, 30)), col("cell")],
        ENRICHED,
    )
    assert (
        df.select(record).first()[0]
        == '{"medallion":null,"TimeStamp":"2024-03-10T02:30:00.000Z","Area":7}'
    )


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (["'a'", "now()"], "takes 3 columns"),
        (["'a'", "now()", "1L"], "column 3 is bigint"),
        (["'a'", "1", "now()"], "column 2"),
    ],
)
def test_sink_rejects_schema_mismatch(spark, columns, complaint):
    with pytest.raises(SinkSchemaMismatchError, match=complaint):
        encode_json_record(
            spark.range(1), [expr(column) for column in columns], ENRICHED
        )
