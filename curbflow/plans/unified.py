"""Consolidate all ride feeds into one table.

Rides are keyed by taxi, driver and pick-up time. Each feed is normalized to a common schema, and a
single aggregation then selects each ride's golden record, avoiding joins between feeds.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from curbflow.functions.times import parse_epoch_millis
from curbflow.schemas import COMPACT_COLUMNS, COMPACT_RIDE, RIDE, select_fields
from curbflow.scratch import resolve_job_folder, materialize
from curbflow.sinks.tables import publish_table
from curbflow.sources.csv_lines import parse_lines
from curbflow.sources.json_messages import decode_json
from curbflow.sources.tables import read_table
from curbflow.sources.text_records import cast_text_records

# Source table for each feed, highest priority first.
FEED_TABLES = {
    "json": "raw_messages",
    "csv": "ride_csv_lines",
    "strings": "string_records",
    "compact": "compact_messages",
}

_RIDE_KEY = ["medallion", "licenseid", "pickuptime"]


def union_feeds(
    raw_messages: DataFrame,
    csv_lines: DataFrame,
    text_records: DataFrame,
    compact_messages: DataFrame,
) -> DataFrame:
    """Union all feeds as compact rides with `feed` and `position`. Invalid records also have `fault` and `text` set."""
    readable = col("readable")
    offset = col("msg_offset")
    payload = make_valid_utf8(col("payload").cast("string"))
    json_rides = _with_epoch_millis(
        decode_json(raw_messages, select_fields(RIDE, *COMPACT_RIDE.names))
    )
    csv_rides = _with_epoch_millis(parse_lines(csv_lines.distinct()))
    text_rides = _with_epoch_millis(
        cast_text_records(text_records.withColumn("original", struct("*")))
    )
    feeds = [
        _normalize_feed(json_rides, readable, offset, payload),
        _normalize_feed(
            csv_rides,
            col("verdict") == "ok",
            col("line_no"),
            concat_ws(": ", "file_name", "line_text"),
        ),
        _normalize_feed(text_rides, lit(True), lit(0), to_json("original")),
        _normalize_feed(
            decode_json(compact_messages, COMPACT_RIDE), readable, offset, payload
        ),
    ]
    return reduce(
        DataFrame.unionByName,
        [feed.withColumn("feed", lit(name)) for name, feed in zip(FEED_TABLES, feeds)],
    )


def _with_epoch_millis(rides: DataFrame) -> DataFrame:
    return rides.withColumns(
        {name: parse_epoch_millis(name) for name in ("pickuptime", "dropofftime")}
    )


def _normalize_feed(
    feed: DataFrame, readable: Column, position: Column, raw_text: Column
) -> DataFrame:
    reject_reason = (
        when(~readable, "unreadable")
        .when(expr("(medallion != '' AND licenseid != '') IS NOT TRUE"), "no_id")
        .when(col("pickuptime").isNull(), "bad_time")
    )
    raw_text = when(col("fault").isNotNull(), raw_text).alias("text")
    return feed.withColumn("fault", reject_reason).select(
        *COMPACT_COLUMNS, position.alias("position"), "fault", raw_text
    )


def select_golden_records(records: DataFrame) -> DataFrame:
    """Select each ride's latest record from its highest-priority `feed`, with counts of its `feeds` and `records`."""
    value_cols = [*(name for name in COMPACT_COLUMNS if name not in _RIDE_KEY), "feed"]
    return (
        records.filter("fault IS NULL")
        .withColumn(
            "rank", array_position(lit(list(FEED_TABLES)), col("feed")).cast("int")
        )
        .groupBy(*_RIDE_KEY)
        .agg(
            F.max(struct(-col("rank"), "position", *value_cols)).alias("best"),
            bit_count(bit_or(expr("shiftleft(1, rank)"))).alias("feeds"),
            count("*").alias("records"),
        )
        .select(
            *_RIDE_KEY, *(f"best.{name}" for name in value_cols), "feeds", "records"
        )
    )


def unify_ride_feeds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Combine the JSON, CSV, all-text and compact feeds into the deduplicated `rides` table.

    Records that are malformed or have an incomplete key are written to `quarantine`.
    """
    folder = resolve_job_folder(spark, folder)
    records = materialize(
        union_feeds(
            *(read_table(spark, data_dir, table) for table in FEED_TABLES.values())
        )
    )
    rejected = records.filter("fault IS NOT NULL").select(
        "feed", "position", "fault", "text"
    )
    publish_table(rejected, f"{folder}/quarantine")
    rides = publish_table(select_golden_records(records), f"{folder}/rides")
    return rides.select(
        "medallion",
        "licenseid",
        col("pickuptime").alias("pickup_ms"),
        "feed",
        "feeds",
        "records",
    )
