"""Per-taxi operating areas, derived from the enriched topic alone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, sqrt
from pyspark.sql.types import StringType, StructType

from curbflow.functions import geo
from curbflow.functions.json_text import (
    STRING_TAG,
    json_type_of,
    object_fields,
    parse_object,
    tag_strings,
)
from curbflow.schemas import ENRICHED, select_fields
from curbflow.sources.json_messages import decode_json
from curbflow.sources.tables import read_table

# The decoder coerces any JSON value to a string. Only medallions that look like another JSON type need a type check.
_MAYBE_NON_STRING_PATTERN = r"^([\[{]|(true|false|-?(Infinity|\d[\d.eE+-]*))\z)"


def count_dropoffs_per_area(messages: DataFrame) -> DataFrame:
    """Count distinct offsets per `medallion` and `area`, keeping non-empty string medallions and valid grid cells."""
    tagged_key = STRING_TAG + "medallion"
    raw_medallion = object_fields(
        parse_object(tag_strings("payload"), StructType().add(tagged_key, StringType()))
    )[tagged_key]
    return (
        decode_json(messages, select_fields(ENRICHED, "medallion", "Area"))
        .filter(
            (col("medallion") != "") & col("area").between(0, geo.GRID_CELL_COUNT - 1)
        )
        .filter(
            ~col("medallion").rlike(_MAYBE_NON_STRING_PATTERN)
            | (json_type_of(raw_medallion) == "string")
        )
        .groupBy("medallion", "area")
        .agg(count_distinct("msg_offset").alias("records"))
    )


def compute_territories(area_counts: DataFrame) -> DataFrame:
    """Compute each taxi's most frequent area, centroid and RMS radius. The grid size bounds each window partition."""
    records = col("records")
    window = Window.partitionBy("medallion")
    x = geo.grid_column("area")
    y = geo.grid_row("area")
    means = {
        name: F.sum(records * axis).over(window) / F.sum(records).over(window)
        for name, axis in (("x", x), ("y", y))
    }
    dx_metres = (x - col("x")) * geo.CELL_WIDTH * geo.METRES_PER_LON
    dy_metres = (y - col("y")) * geo.CELL_HEIGHT * geo.METRES_PER_LAT
    return (
        area_counts.withColumns(means)
        .groupBy("medallion")
        .agg(
            F.sum(records).alias("records"),
            count("*").alias("areas"),
            min_by("area", col("area") - records * geo.GRID_CELL_COUNT).alias(
                "top_area"
            ),
            (F.max(records) / F.sum(records)).alias("top_share"),
            (geo.WEST + geo.CELL_WIDTH * (F.max("x") + 0.5)).alias("centre_lon"),
            (geo.NORTH - geo.CELL_HEIGHT * (F.max("y") + 0.5)).alias("centre_lat"),
            sqrt(
                F.sum(records * (dx_metres**2 + dy_metres**2)) / F.sum(records)
            ).alias("radius_metres"),
        )
    )


def taxi_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each taxi's territory: its most frequent area and the centroid and spread of its drop-offs."""
    return compute_territories(
        count_dropoffs_per_area(read_table(spark, data_dir, "enriched_messages"))
    )
