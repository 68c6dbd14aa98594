"""Check that every job with a reference SQL query returns the same rows as that query."""

import re
from pathlib import Path

import pytest

from curbflow.definitions import load_job_sql
from curbflow.jobs import JOBS, TEXT_FILE_JOBS
from tests.comparing import assert_same_rows, run_duckdb_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]

# These jobs return one row per grid cell, column or fitted model, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "grid_heat_map": 100_000,
    "profile_string_records": 17,
    "fit_fare_tariff": 1,
}


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_duckdb_sql(load_job_sql(JOBS[name]), data_dir)
    assert len(expected) or data == "small_data"
    assert_same_rows(JOBS[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job not in TEXT_FILE_JOBS]
)
def test_job_handles_empty_tables(spark, empty_data, name):
    assert len(JOBS[name](spark, empty_data).toArrow()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_documented_jobs_match_registered_jobs():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### `(\w+)`", catalogue, re.MULTILINE) == list(JOBS)
