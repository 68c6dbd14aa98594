"""Tests for the enrichment job, its restarts, and the end-to-end pipeline from CSV files to the consumer."""

import json
import os
import time
from collections import Counter

import pytest

from curbflow.cli import main
from curbflow.jobs import JOBS
from tests import samples


def taxis(first_offset: int, *medallions: str) -> list[dict]:
    return samples.messages(
        [json.dumps({"medallion": medallion}) for medallion in medallions], first_offset
    )


@pytest.fixture
def depot(tmp_path):
    """Create an input directory and return a function that writes a CSV file to it."""
    input_dir = tmp_path / "depot"
    input_dir.mkdir()

    def add_file(name: str, *rides: dict | str) -> str:
        (input_dir / name).write_text(
            "\n".join(r if isinstance(r, str) else samples.ride_line(r) for r in rides)
        )
        return str(input_dir)

    return add_file


def test_cli_services_run_pipeline_end_to_end(spark, depot, tmp_path, capsys):
    raw_path = str(tmp_path / "raw")
    enriched_path = str(tmp_path / "enriched")

    def run_service(*args: str) -> None:
        main([*args, "--folder", str(tmp_path / args[0]), "--drain"], spark)

    run_service("enrich", raw_path, enriched_path)
    run_service(
        "publish",
        depot(
            "monday.csv", *(samples.ride(0, medallion=medallion) for medallion in "aab")
        ),
        raw_path,
    )
    run_service("enrich", raw_path, enriched_path, "--print-enriched")
    run_service("consume", enriched_path)
    stdout = capsys.readouterr().out
    assert stdout.count('"payment_type"') == stdout.count('"Area"') == 3
    stored_rows = spark.read.parquet(str(tmp_path / "consume" / "records")).collect()
    assert Counter(row.medallion for row in stored_rows) == {"a": 2, "b": 1}


def test_cli_lists_and_runs_jobs(spark, small_data, tmp_path, capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS)
    statement = "SELECT count(*) AS rides FROM TaxiRides"
    main(
        [
            "run",
            "sql_over_rides",
            small_data,
            "--statement",
            statement,
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path)).first().rides == len(
        samples.read_rows(small_data)
    )
    with pytest.raises(SystemExit):
        main(["run", "grid_heat_map", small_data, "--strict"], spark)


def test_cli_exits_with_root_cause_on_failure(spark, odd_data, tmp_path):
    with pytest.raises(
        SystemExit, match=r"^curbflow: \[PATH_NOT_FOUND\] .*taxi_rides.parquet.$"
    ):
        main(["run", "grid_heat_map", str(tmp_path)], spark)
    with pytest.raises(
        SystemExit, match=r"^curbflow: \S+ unreadable message at offset \d+$"
    ):
        main(["run", "select_all_rides_stream", odd_data, "--strict"], spark)
