"""Row-level operations on the ride table: grid lookup, formatting, extraction, enrichment and SQL access."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, concat, lit
from pyspark.sql.types import FloatType

from curbflow.catalog import run_sql
from curbflow.functions.geo import cell_centre, cell_id, in_bbox
from curbflow.functions.numbers import format_float
from curbflow.operators.loads import arrival_date, arrival_date_filter
from curbflow.operators.rides import (
    to_compact_rides,
    enrichment_columns,
    locate_rides,
    ride_ends,
)
from curbflow.schemas import COMPACT_COLUMNS, COMPACT_RIDE, ENRICHED
from curbflow.scratch import resolve_job_folder
from curbflow.sinks.records import bind_to_schema
from curbflow.sinks.tables import Table, publish_table
from curbflow.sources.tables import read_rides

RIDES_PER_AREA_SQL = """
    SELECT area, rides, count_total, toCoords(area).lon AS centre_lon, toCoords(area).lat AS centre_lat
    FROM (
        SELECT toCellId(dropOffLon, dropOffLat) AS area, count(*) AS rides, count(total) AS count_total
        FROM TaxiRides
        WHERE isInNYC(dropOffLon, dropOffLat)
        GROUP BY area
    )
"""

BACKFILL_TIME = datetime(2024, 3, 12, 6, 0, 0, 123789, tzinfo=UTC)


def locate_endpoints(rides: DataFrame) -> DataFrame:
    """Return one row per ride endpoint with its `in_box` flag, grid `cell` and cell centre."""
    endpoints = ride_ends(rides, "msg_offset").select(
        "msg_offset",
        "ride_end",
        in_bbox("lon", "lat").alias("in_box"),
        cell_id("lon", "lat").alias("cell"),
    )
    return endpoints.withColumns(cell_centre("cell"))


def format_ride() -> Column:
    """Format a compact ride as `[medallion,licenseId,...,total]`, rendering missing values as `null`."""
    values = [
        (
            format_float(name)
            if field.dataType == FloatType()
            else col(name).cast("string")
        )
        for name, field in zip(COMPACT_COLUMNS, COMPACT_RIDE)
    ]
    return concat(lit("["), array_join(array(*values), ",", "null"), lit("]"))


def locate_ride_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pick-up and drop-off is in the city, and add its grid cell and cell centre."""
    return locate_endpoints(read_rides(spark, data_dir))


def format_ride_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each ride with valid timestamps in the bracketed text format used in logs."""
    rides = to_compact_rides(read_rides(spark, data_dir), "msg_offset")
    return rides.select("msg_offset", format_ride().alias("ride_text"))


def extract_city_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write compact rides that have valid timestamps and start and end in the city to the `city_rides` table."""
    rides = to_compact_rides(locate_rides(read_rides(spark, data_dir)), "msg_offset")
    return publish_table(rides, f"{resolve_job_folder(spark, folder)}/city_rides")


def sql_over_rides(
    spark: SparkSession, data_dir: str, statement: str = RIDES_PER_AREA_SQL
) -> DataFrame:
    """Run SQL against `TaxiRides` with the geo functions available. The default query counts rides per area."""
    return run_sql(read_rides(spark, data_dir), statement)


def enrich_rides_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    moment: datetime = BACKFILL_TIME,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill enriched JSON records from the stored rides, using `moment` as the processing timestamp.

    Records are partitioned by arrival date. If `dates` is given, only those partitions are overwritten.
    """
    schema = f"msg_offset bigint, arrival_date date, {ENRICHED.toDDL()}"
    path = f"{resolve_job_folder(spark, folder)}/enriched"
    table = Table(
        spark,
        path,
        schema,
        by_day="arrival_date",
        file_format="json",
        in_time_order=True,
    )
    rides = read_rides(spark, data_dir)
    if dates is not None:
        rides = rides.filter(arrival_date_filter(dates))
    fields = bind_to_schema(rides, enrichment_columns(moment), ENRICHED)
    records = rides.select("msg_offset", arrival_date().alias("arrival_date"), *fields)
    table.replace(records, days=table.days() if dates is None else dates)
    return table.read().toDF(
        "msg_offset", "arrival_date", "medallion", "stamped_at", "area"
    )
