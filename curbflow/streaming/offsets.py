"""Audit a partitioned topic for missing and redelivered messages.

State is stored as contiguous offset ranges per partition, so it grows with the number of gaps, not messages.
Each micro-batch is merged only with nearby ranges. Sorting a skewed partition is spread across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when

from curbflow.operators.ordered import OrderedGroups, max_before
from curbflow.operators.ranges import Ranges
from curbflow.scratch import cached, materialize
from curbflow.sources.tables import MESSAGE_KEY, stream_table
from curbflow.streaming.job import StreamJob

_RANGE_SCHEMA = (
    "partition_id bigint, first_offset bigint, last_offset bigint, deliveries bigint,"
    " first_seen timestamp, last_seen timestamp"
)


class OffsetAudit(StreamJob):
    """Maintains the `ranges` table: maximal contiguous offset ranges with delivery counts and arrival times."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.ranges = self.keyed_table(
            "ranges",
            _RANGE_SCHEMA,
            ["partition_id", "first_offset"],
            sort_by="last_offset",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_KEY, "arrived_at")

    def write(self, batch: DataFrame, label: str) -> None:
        new_ranges = batch.groupBy(
            "partition_id", col("partition_offset").alias("first_offset")
        ).agg(
            F.max("partition_offset").alias("last_offset"),
            count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        with cached(new_ranges):
            is_nearby = Ranges.covering(
                new_ranges, "first_offset", reach=1, slot=2**20
            ).overlap("first_offset", "last_offset")
            stored_ranges = self.ranges.read(
                matching=new_ranges.select("partition_id").distinct(), where=is_nearby
            )
            with cached(stored_ranges), cached(
                self._joined(new_ranges, stored_ranges)
            ) as merged_ranges:
                self.ranges.exchange(stored_ranges, merged_ranges, label)

    @staticmethod
    def _joined(new_ranges: DataFrame, stored_ranges: DataFrame) -> DataFrame:
        """Merge overlapping or adjacent offset ranges within each partition (gaps and islands)."""
        ranges = new_ranges.withColumn("is_fresh", lit(1)).union(
            stored_ranges.withColumn("is_fresh", lit(0))
        )
        ordered = OrderedGroups(ranges, ["partition_id"], ["first_offset", "is_fresh"])
        island_start = when(
            expr("reached IS NULL OR first_offset - 1 > reached"), col("first_offset")
        )
        return (
            ordered.annotate(
                ordered.annotate(reached=max_before("last_offset")),
                opened=max_before(island_start),
            )
            .groupBy(
                "partition_id", greatest("opened", island_start).alias("first_offset")
            )
            .agg(
                F.max("last_offset").alias("last_offset"),
                F.sum("deliveries").alias("deliveries"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )

    def result(self) -> DataFrame:
        ordered = OrderedGroups(
            materialize(self.ranges.read()), ["partition_id"], ["first_offset"]
        )
        return ordered.annotate(reached=max_before("last_offset")).selectExpr(
            "partition_id",
            "first_offset",
            "last_offset",
            "deliveries",
            "deliveries - (last_offset - first_offset + 1) AS redeliveries",
            "first_seen",
            "last_seen",
            "first_offset - reached - 1 AS missing_before",
        )


def audit_offsets_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report each partition's contiguous offset ranges, with redelivery counts and the gap before each range."""
    return OffsetAudit(spark, folder).drain(
        stream_table(spark, data_dir, "text_avro_messages")
    )
