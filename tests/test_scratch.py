"""Intermediate results are written to storage shared by all executors."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark import SparkContext
from pyspark.errors import AnalysisException

from curbflow.scratch import (
    RollingMaterializer,
    truncate_lineage,
    resolve_job_folder,
    materialize,
    get_checkpoint_folder,
    temporary_tables,
)


def is_stored(table) -> bool:
    return all(Path(urlsplit(file).path).exists() for file in table.inputFiles())


def test_tables_and_job_folders_use_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: overrides.get(key) or original_get(key, *default),
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        str(tmp_path) in path for path in [*files, resolve_job_folder(spark, None)]
    )


def test_loop_state_is_checkpointed_to_files(spark):
    get_checkpoint_folder(spark)
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    state = truncate_lineage(spark.range(3))
    assert (
        set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints and state.count() == 3
    )


def test_loop_retains_only_input_and_latest_state(spark):
    materializer = RollingMaterializer()
    temp_dfs = []
    versions = [materialize(spark.range(3))]
    for _ in range(2):
        with temporary_tables():
            temp_dfs.append(materialize(versions[-1].selectExpr("id + 1 AS id")))
            versions.append(materializer.store(temp_dfs[-1]))
    with pytest.raises(AnalysisException):
        materializer.store(versions[-1].select("id", "id"))
    assert [*map(is_stored, versions)] == [True, False, True] and not any(
        map(is_stored, temp_dfs)
    )
    assert sorted(materialize(versions[-1]).collect()) == [(2,), (3,), (4,)]


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda sc: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)
