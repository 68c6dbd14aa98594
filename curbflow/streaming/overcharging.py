"""Detect overcharging by comparing streaming fares with each route's historical median."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators.rides import ROUTE
from curbflow.plans.routes import (
    select_valid_fares,
    is_overcharged,
    compute_median_fares,
)
from curbflow.schemas import RIDE, select_fields
from curbflow.scratch import resolve_job_folder
from curbflow.sinks.tables import publish_table
from curbflow.sources.json_messages import decode_valid_json
from curbflow.sources.tables import read_rides, stream_table
from curbflow.streaming.job import AppendJob

_USED_FIELDS = select_fields(
    RIDE,
    "medallion",
    "pickUpLon",
    "pickUpLat",
    "dropOffLon",
    "dropOffLat",
    "fare_amount",
)


class OverchargeAlerts(AppendJob):
    """Joins the raw topic with the stored output of `compute_median_fares` and keeps fares far above the median.

    The join is stateless, so adaptive query execution can broadcast a small side or split a skewed route.
    """

    schema = "msg_offset bigint, medallion string, pickup_cell int, dropoff_cell int, fare_amount float, median_fare float"

    def __init__(self, routes: DataFrame, folder: str | None = None):
        super().__init__(routes.sparkSession, folder)
        self.routes = routes

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            select_valid_fares(decode_valid_json(messages, _USED_FIELDS))
            .join(self.routes, ROUTE)
            .filter(is_overcharged())
        )


def overcharge_alerts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on messages whose fare is more than twice the historical median for their route."""
    folder = resolve_job_folder(spark, folder)
    median_fares = publish_table(
        compute_median_fares(select_valid_fares(read_rides(spark, data_dir))),
        f"{folder}/usual_fares",
    )
    return OverchargeAlerts(median_fares, folder).drain(
        stream_table(spark, data_dir, "raw_messages")
    )
