"""Streaming SQL queries match their batch results and emit a changelog."""

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from curbflow.cli import main
from curbflow.plans.rides import RIDES_PER_AREA_SQL, sql_over_rides
from curbflow.streaming.live_sql import LiveSql, apply_changelog
from tests import samples
from tests.comparing import assert_same_rows
from tests.feeds import StreamHarness

STATEMENTS = {
    "per area": RIDES_PER_AREA_SQL,
    "having": "SELECT medallion, payment_type, count(*) AS n FROM TaxiRides GROUP BY 1, 2 HAVING count(*) < 2",
    "without its key": "SELECT count(*) AS n FROM TaxiRides GROUP BY medallion ORDER BY n LIMIT 40",
    "no aggregation": "SELECT medallion FROM TaxiRides WHERE total > 10",
}


@pytest.mark.parametrize("statement", STATEMENTS.values(), ids=STATEMENTS)
def test_streaming_query_matches_batch_result(
    spark, odd_data, tmp_path, monkeypatch, statement
):
    harness = StreamHarness(spark, tmp_path, None)
    harness.run = lambda: LiveSql(
        *harness.streams(), statement, str(tmp_path / "job")
    ).drain()
    harness.after(*samples.read_rows(odd_data)[::2])
    harness.deliver(samples.read_rows(odd_data)[1::2])
    harness.run_into_failure(monkeypatch)
    expected = sql_over_rides(spark, odd_data, statement).toArrow()
    assert_same_rows(harness.run().toArrow(), expected)
    assert_same_rows(
        apply_changelog(
            spark.read.parquet(str(tmp_path / "job" / "changes")).drop("batch")
        ).toArrow(),
        expected,
    )


def test_rejects_unsupported_streaming_query(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, None)
    harness.deliver([samples.ride(1)])
    with pytest.raises(AnalysisException):
        LiveSql(*harness.streams(), "SELECT * FROM TaxiRides ORDER BY total").drain()


def test_cli_counts_from_latest_offset_and_emits_retractions(spark, tmp_path):
    source, sink = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    command = ["query", f"jsonl:{source}", "count", "--sink", f"jsonl:{sink}"]
    for file_index, medallions in enumerate(["x", "ab", "a", ""]):
        (source / f"{file_index}.jsonl").write_text(
            "".join(
                f'{{"medallion":"{medallion}","total":1}}\nping\n'
                for medallion in medallions
            )
        )
        main([*command, "--folder", f"{tmp_path}/job", "--drain"], spark)
    lines = [
        line
        for file in sink.glob("batch=*/part-*")
        for line in file.read_text().splitlines()
    ]
    changes = Counter(tuple(json.loads(line).values()) for line in lines)
    assert changes == Counter(
        [(True, "a", 1), (True, "b", 1), (False, "a", 1), (True, "a", 2)]
    )
    assert spark.read.parquet(f"{tmp_path}/job/intake/quarantine").count() == 3


def test_cli_prints_all_rides_from_earliest_offset(spark, tmp_path, capsys):
    samples.write_rows(
        tmp_path / "raw" / "1.parquet",
        "raw_messages",
        samples.messages(['{"medallion":"shown"}'] * 30),
    )
    main(
        [
            "query",
            f"{tmp_path}/raw",
            "all",
            "--start",
            "earliest",
            "--folder",
            f"{tmp_path}/job",
            "--drain",
        ],
        spark,
    )
    assert capsys.readouterr().out == ("| true | shown" + " | null" * 16 + " |\n") * 30
