"""Tests for finding shareable rides among densely clustered routes."""

from curbflow.definitions import load_job_sql
from curbflow.operators import regions
from curbflow.plans import sharing
from curbflow.sources.tables import read_rides
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.shuffles import measure_shuffle_bytes


def test_rides_are_not_replicated_to_every_nearby_route(spark):
    rides = spark.range(4000).selectExpr(
        "id AS msg_offset",
        "string(id) AS licenseid",
        "format_string('2024-03-01 08:%02d:00', id % 59) AS pickuptime",
        "float(-73.9805 + id % 4 * 0.0014) AS pickuplon",
        "float(40.7505 + id div 4 % 4 * 0.00125) AS pickuplat",
        "float(-73.9505 + id div 16 % 4 * 0.0014) AS dropofflon",
        "float(40.7805 + id div 64 % 4 * 0.00125) AS dropofflat",
    )
    assert (
        measure_shuffle_bytes(spark, lambda: sharing.find_sharing_partners(rides))
        < 4000 * 150
    )


def test_finds_all_partners_with_hot_routes_and_oversized_regions(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(regions, "REGION_ROWS", 30)
    partners = sharing.find_sharing_partners(read_rides(spark, odd_data), few=3)
    assert_same_rows(
        partners.toArrow(),
        run_duckdb_sql(load_job_sql(sharing.shareable_rides), odd_data),
    )
