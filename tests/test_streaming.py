"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import math
import os
import re
import struct
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from curbflow.definitions import load_job_sql
from curbflow.session import CLUSTER_SETTINGS
from curbflow.sinks import tables
from curbflow.sinks.console import ConsoleSink
from curbflow.sources.tables import BATCH_BYTES_SETTING, stream_table
from curbflow.streaming import (
    activity,
    aggregates,
    in_order,
    intake,
    payments,
    rest_breaks,
    sliding,
)
from curbflow.streaming.job import await_with_metrics
from curbflow.streaming.offsets import audit_offsets_stream
from curbflow.streaming.overcharging import overcharge_alerts_stream
from curbflow.streaming.traffic import traffic_slowdowns_stream
from curbflow.streaming.watermarked import WatermarkedWindows
from tests import samples
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.feeds import StreamHarness

RIDES = ["taxi_rides"]


def test_backlog_is_processed_in_multiple_batches(spark, odd_data, tmp_path, settings):
    settings({BATCH_BYTES_SETTING: "1"})
    harness = StreamHarness(spark, tmp_path, aggregates.LastPositions)
    rides = samples.read_rows(odd_data)
    for part in range(3):
        harness.deliver(rides[part::3])
    result_df = harness.run()
    assert len(list(tmp_path.glob("job/rows/commit=*"))) == 3
    assert_same_rows(
        result_df.toArrow(),
        run_duckdb_sql(load_job_sql(aggregates.taxi_last_position_stream), odd_data),
    )


@pytest.mark.parametrize("job_class", [in_order.CountChangelog, in_order.ClosedWindows])
def test_ordered_job_fails_when_files_arrive_out_of_offset_order(
    spark, tmp_path, settings, job_class
):
    settings({BATCH_BYTES_SETTING: "1"})
    harness = StreamHarness(spark, tmp_path, job_class)
    for index, offset in enumerate((10, 1)):
        harness.deliver([samples.ride(offset)])
        os.utime(
            tmp_path / "taxi_rides.parquet" / f"{harness.instalments}.parquet",
            (1e9 + index, 1e9 + index),
        )
    with pytest.raises(StreamingQueryException, match="offset 1 came after offset 10"):
        harness.run()


@pytest.mark.parametrize("job_class", [intake.Passthrough, in_order.CountChangelog])
def test_console_sink_prints_each_row_of_large_batch_once(
    spark, tmp_path, capsys, job_class
):
    rides = [samples.ride(n, medallion=f"taxi-{n}") for n in range(1000)]
    messages = samples.messages([*map(samples.ride_json, rides)])
    table = "taxi_rides" if job_class is in_order.CountChangelog else "raw_messages"
    data_dir = samples.write_tables(tmp_path, taxi_rides=rides, raw_messages=messages)
    stored_df = job_class(spark, sinks=[ConsoleSink()]).drain(
        stream_table(spark, data_dir, table)
    )
    assert sorted(map(int, re.findall(r"taxi-(\d+)", capsys.readouterr().out))) == list(
        range(1000)
    )
    assert stored_df.count() == 1000


def test_cluster_state_store_recovers_after_failure(
    spark, tmp_path, monkeypatch, settings
):
    settings(CLUSTER_SETTINGS)
    harness = StreamHarness(spark, tmp_path, aggregates.AreaHourTotals)
    harness.after(samples.ride(1))
    harness.deliver([samples.ride(2, total=20.0)])
    harness.run_into_failure(monkeypatch)
    assert [
        (row["rides"], row["avg_total"])
        for row in harness.after(samples.ride(3, total=None))
    ] == [(3, 15.0)]


def test_open_window_survives_restart_and_late_rides_are_counted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, in_order.ClosedWindows)
    assert harness.after(samples.ride(0, dropofftime=None)) == []
    assert harness.after(samples.ride(1, 4), samples.ride(2, -1)) == []
    assert [
        row["rides"]
        for row in harness.after(
            samples.ride(3, 0), samples.ride(4, 5), samples.ride(5, 4)
        )
    ] == [2]
    assert harness.job().late_rides() == 2


def test_watermark_respects_allowed_delay_and_reports_dropped_rows(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda session, folder: WatermarkedWindows(
            session, folder, allowed_delay="1 minute"
        ),
    )
    future_dated_ride = samples.ride(
        2, 86400, arrived_at=samples.START + timedelta(seconds=630)
    )
    harness.deliver([samples.ride(1), future_dated_ride])
    job = harness.job()
    assert job.drain(*harness.streams()).isEmpty() and job.left_out == {
        "ended_after_arrival": 1
    }
    assert [
        row["rides"] for row in harness.after(samples.ride(3, 1), samples.ride(4, 170))
    ] == [2]

    harness.deliver([samples.ride(5, 2)])
    assert [row.rides for row in job.drain(*harness.streams()).collect()] == [2]
    assert job.left_out == {"late_updates": 1}


def test_dropped_row_count_includes_batches_evicted_from_recent_progress():
    state_operator = SimpleNamespace(numRowsDroppedByWatermark=2)
    batches = [
        SimpleNamespace(batchId=n, stateOperators=[state_operator], observedMetrics={})
        for n in range(250)
    ]
    query = SimpleNamespace()
    batch_counts = iter([70, 140, 210, 250])

    def fake_await_termination(_) -> bool:
        query.recentProgress = batches[: (batch_count := next(batch_counts))][-100:]
        return batch_count == len(batches)

    query.awaitTermination = fake_await_termination
    assert await_with_metrics(query) == {"late_updates": 500}


def test_recent_speed_state_survives_restart(spark, tmp_path):
    def make_window_rides(window_index: int, miles: float) -> list[dict]:
        return [
            samples.ride(3 * window_index + n, 900 * window_index, trip_distance=miles)
            for n in range(3)
        ]

    harness = StreamHarness(spark, tmp_path, None)
    for rides in (
        make_window_rides(0, 3) + make_window_rides(1, 4) + make_window_rides(2, 1),
        make_window_rides(9, 2) + make_window_rides(10, 2),
    ):
        harness.deliver(rides)
        result_df = traffic_slowdowns_stream(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert [row.is_slowdown for row in result_df.orderBy("window_end").collect()] == [
        False,
        False,
        True,
        False,
    ]
    assert_same_rows(
        result_df.toArrow(),
        run_duckdb_sql(load_job_sql(traffic_slowdowns_stream), str(tmp_path)),
    )


def test_overcharge_alert_requires_enough_history_and_fare_above_twice_median(
    spark, tmp_path
):
    historical_rides = [
        samples.ride(n, dropofflat=40.76 if n < 5 else 40.8) for n in range(9)
    ]
    live_rides = [
        samples.ride(0, fare_amount=fare, dropofflat=lat)
        for fare, lat in ((16, 40.76), (17, 40.76), (99, 40.8))
    ]
    messages = samples.messages([*map(samples.ride_json, live_rides)])
    alerts_df = overcharge_alerts_stream(
        spark,
        samples.write_tables(
            tmp_path, taxi_rides=historical_rides, raw_messages=messages
        ),
    )
    assert [(row.fare_amount, row.median_fare) for row in alerts_df.collect()] == [
        (17, 8)
    ]


def test_only_changed_counts_are_printed(spark, tmp_path, capsys):
    def make_counts_job(session, folder):
        return aggregates.MedallionCounts(session, folder, sinks=[ConsoleSink()])

    harness = StreamHarness(spark, tmp_path, make_counts_job, ["raw_messages"])
    harness.after(
        *samples.messages(
            ['{"medallion":"idle","total":1}', '{"medallion":"busy","total":1}']
        )
    )
    assert "idle" in capsys.readouterr().out
    harness.after(*samples.messages(['{"medallion":"busy","total":1}'], first_offset=2))
    output = capsys.readouterr().out.replace(" ", "")
    assert "|busy|2|" in output and "idle" not in output


def test_payments_are_matched_regardless_of_topic_lag(spark, tmp_path):
    def make_message(offset: int, payload, **delay) -> dict:
        return {
            "msg_offset": offset,
            "arrived_at": samples.START + timedelta(**delay),
            "payload": payload,
        }

    raw_payload = samples.ride_json(samples.ride(0))
    compact_payload = samples.compact_json(samples.ride(0)).encode()
    harness = StreamHarness(
        spark, tmp_path, payments.PaymentMatcher, ["compact_messages", "raw_messages"]
    )
    harness.deliver(
        [
            make_message(1, compact_payload, minutes=25),
            make_message(2, compact_payload, days=30),
        ]
    )
    harness.deliver([make_message(1, raw_payload, days=60)], "raw_messages")
    assert [row.raw_offset for row in harness.run().collect()] == [None, None]
    harness.deliver(
        [
            make_message(2, raw_payload, minutes=35),
            make_message(3, raw_payload, minutes=35, microseconds=1),
        ],
        "raw_messages",
    )
    assert {row.compact_offset: row.raw_offset for row in harness.run().collect()} == {
        1: 2,
        2: None,
    }


def test_inactivity_alert_is_emitted_before_taxi_resumes(spark, tmp_path):
    def make_ride(
        offset: int, medallion: str | None, hours: int, micros: int = 0
    ) -> dict:
        arrived_at = samples.START + timedelta(hours=hours, microseconds=micros)
        return samples.ride(offset, medallion=medallion, arrived_at=arrived_at)

    harness = StreamHarness(spark, tmp_path, activity.InactivityAlerts)
    assert harness.after(make_ride(1, "a", 0), make_ride(2, None, 24)) == []
    (open_alert,) = harness.after(make_ride(3, None, 24, micros=1))
    assert (open_alert["medallion"], open_alert["resumed_at"]) == ("a", None)
    (resolved_alert,) = harness.after(make_ride(4, "a", 99))
    assert resolved_alert["resumed_at"] - resolved_alert["last_seen"] == timedelta(
        hours=99
    )


def test_late_ride_merges_two_shifts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, activity.DriverShifts)
    assert len(harness.after(samples.ride(1), samples.ride(2, 600 + 4 * 3600))) == 2
    assert [
        (row["rides"], row["sum_total"])
        for row in harness.after(samples.ride(3, 1, total=None))
    ] == [(3, 20.0)]


def test_late_ride_updates_shift_starts_on_subsequent_days(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, rest_breaks.RestAlerts)

    def run_and_get_alert_hours(*pickup_hours: int) -> list[float]:
        alerts = harness.after(
            *(
                samples.ride(harness.instalments * 1000 + hour, hour * 3600)
                for hour in pickup_hours
            )
        )
        return sorted(
            (row["pickup_at"].replace(tzinfo=None) - samples.START) / timedelta(hours=1)
            for row in alerts
        )

    assert run_and_get_alert_hours(15, 30, 45, 60, 75, 90, 300, 320) == [
        30,
        60,
        90,
        320,
    ]
    assert run_and_get_alert_hours(0, 313) == [15, 45, 75, 313, 320]


def test_late_rides_retract_surge_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, sliding.DemandSurges)
    assert [
        row["pickups"]
        for row in harness.after(*(samples.ride(n, 24 * 3600) for n in range(3)))
    ] == [3]
    assert [
        row["pickups"]
        for row in harness.after(*(samples.ride(n, 0) for n in range(3, 21)))
    ] == [18]


def test_ingestion_prints_valid_rides_and_quarantines_or_fails_on_malformed_messages(
    spark, tmp_path, capsys
):
    data_dir = samples.write_tables(
        tmp_path, raw_messages=samples.messages(['{"medallion":"shown"}', "ping", None])
    )
    job = intake.RideIngestion(spark, sinks=[ConsoleSink()])
    assert job.drain(stream_table(spark, data_dir, "raw_messages")).count() == 1
    assert sorted(
        (row.msg_offset, row.payload) for row in job.quarantine.read().collect()
    ) == [(1, b"ping"), (2, None)]
    assert "shown" in capsys.readouterr().out
    assert (
        spark.table("TaxiRides").isStreaming
        and len(spark.table("TaxiRides").columns) == 18
    )
    with pytest.raises(StreamingQueryException, match="unreadable message at offset 1"):
        intake.RideIngestion(spark, strict=True).drain(
            stream_table(spark, data_dir, "raw_messages")
        )


def test_archive_compacts_files_from_multiple_runs(spark, odd_data, tmp_path):
    harness = StreamHarness(spark, tmp_path, intake.RideArchive, ["raw_messages"])
    for part in range(2):
        harness.deliver(
            samples.read_rows(odd_data, "raw_messages")[part::2], "raw_messages"
        )
        rows_before = harness.run().toArrow()
    archive = harness.job()
    archive.merge_small_files()
    archive.merge_small_files()
    assert len(list(tmp_path.glob("job/rides/commit=*"))) == 3
    assert set(
        Counter(
            Path(file).parent.name for file in archive.result().inputFiles()
        ).values()
    ) == {1}
    assert_same_rows(archive.result().toArrow(), rows_before)
