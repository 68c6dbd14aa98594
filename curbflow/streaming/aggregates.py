"""Tables maintained by streaming aggregations. No watermark is set, so late rides are always included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    struct,
    timestamp_seconds,
    window,
)

from curbflow.functions.columns import floor_to_multiple
from curbflow.functions.geo import cell_id
from curbflow.functions.numbers import finite
from curbflow.functions.text import is_not_blank
from curbflow.functions.times import HOUR, utc_date
from curbflow.operators.rides import locate_rides, timed
from curbflow.schemas import RIDE, select_fields
from curbflow.sources.json_messages import decode_valid_json
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import UpsertJob


class MedallionCounts(UpsertJob):
    """Counts ride messages with a non-null total per taxi."""

    schema = "medallion string, count_total bigint"
    key = ("medallion",)

    def transform(self, messages: DataFrame) -> DataFrame:
        rides = decode_valid_json(messages, select_fields(RIDE, "medallion", "total"))
        return rides.groupBy("medallion").agg(count("total").alias("count_total"))


class AreaHourTotals(UpsertJob):
    """Counts rides and averages their finite totals per drop-off cell and hour."""

    schema = "area int, hour_start timestamp, rides bigint, avg_total double, day date"
    key = ("area", "hour_start")
    by_day = "day"

    def transform(self, rides: DataFrame) -> DataFrame:
        return (
            timed(locate_rides(rides, "dropoff"), "dropoff")
            .groupBy(
                col("dropoff_cell").alias("area"),
                floor_to_multiple("dropoff_s", HOUR).alias("hour_s"),
            )
            .agg(count("*").alias("rides"), avg(finite("total")).alias("avg_total"))
            .withColumns(
                {"hour_start": timestamp_seconds("hour_s"), "day": utc_date("hour_s")}
            )
        )


class MessageCounts(UpsertJob):
    """Counts total and non-blank messages in five-second tumbling windows of arrival time."""

    schema = "window_start timestamp, window_end timestamp, messages bigint, non_blank bigint"
    key = ("window_start",)

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(window("arrived_at", "5 seconds"))
            .agg(
                count("*").alias("messages"),
                count_if(is_not_blank("payload")).alias("non_blank"),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "messages",
                "non_blank",
            )
        )


class LastPositions(UpsertJob):
    """Tracks each taxi's latest drop-off in the city, breaking ties by highest offset."""

    schema = "medallion string, msg_offset bigint, licenseid string, seen_at timestamp, lon float, lat float, cell int"
    key = ("medallion",)

    def transform(self, rides: DataFrame) -> DataFrame:
        return (
            timed(
                locate_rides(rides.filter("medallion IS NOT NULL"), "dropoff"),
                "dropoff",
            )
            .withColumn("seen_at", timestamp_seconds("dropoff_s"))
            .withColumnsRenamed({"dropofflon": "lon", "dropofflat": "lat"})
            .groupBy("medallion")
            .agg(
                F.max(struct("seen_at", "msg_offset", "licenseid", "lon", "lat")).alias(
                    "latest"
                )
            )
            .select("medallion", "latest.*")
            .withColumn("cell", cell_id("lon", "lat"))
        )


def count_by_medallion_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a running count per taxi of the raw topic's rides with a non-null total."""
    return MedallionCounts(spark, folder).drain(
        stream_table(spark, data_dir, "raw_messages")
    )


def avg_total_per_area_hour(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a running average of the total paid per drop-off area and hour."""
    return AreaHourTotals(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )


def tumbling_message_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the raw topic's messages in five-second tumbling windows."""
    return MessageCounts(spark, folder).drain(
        stream_table(spark, data_dir, "raw_messages")
    )


def taxi_last_position_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each taxi's last known position in the city; a late-arriving older ride never overwrites a newer one."""
    return LastPositions(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )
