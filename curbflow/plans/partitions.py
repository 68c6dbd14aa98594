"""Merge a topic with per-partition offsets into one globally ordered log, for jobs that depend on stream order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    timestamp_micros,
    unix_micros,
)

from curbflow.operators.ordered import OrderedGroups, max_before, count_before
from curbflow.scratch import resolve_job_folder, materialize
from curbflow.sinks.tables import AppendOnlyTable
from curbflow.sources.tables import MESSAGE_KEY, PARTITIONED_LOG_SCHEMA, read_table

MERGED_LOG_SCHEMA = f"msg_offset bigint, ordered_at timestamp, {PARTITIONED_LOG_SCHEMA}"


def assign_global_offsets(
    headers: DataFrame, start_offset: int = 0, min_micros: int | None = None
) -> DataFrame:
    """Assign `msg_offset` to deduplicated, materialized messages, ordered by `ordered_at`, partition and offset.

    Clocks can move backwards, so `ordered_at` is the partition's running max arrival time, which preserves its order.
    """
    arrival = unix_micros("arrived_at")
    by_partition = OrderedGroups(
        headers, ["partition_id"], ["partition_offset"]
    ).annotate(latest=max_before(arrival))
    sort_time = greatest(arrival, "latest", lit(min_micros).cast("bigint")).alias(
        "micros"
    )
    ordered = OrderedGroups(
        materialize(by_partition.select(*MESSAGE_KEY, sort_time)),
        [],
        ["micros", *MESSAGE_KEY],
    )
    return ordered.annotate(earlier=count_before()).select(
        *MESSAGE_KEY,
        (col("earlier") + start_offset).alias("msg_offset"),
        timestamp_micros("micros").alias("ordered_at"),
    )


def append_new_messages(log: AppendOnlyTable, messages: DataFrame) -> None:
    """Append messages not yet in the log, after all existing ones. Payloads are not involved in the ordering."""
    existing = log.read()
    new_headers = materialize(
        messages.drop("payload").distinct().join(existing, MESSAGE_KEY, "left_anti")
    )
    if not new_headers.isEmpty():
        next_offset, latest_micros = existing.agg(
            count("*"), unix_micros(F.max("ordered_at"))
        ).first()
        offsets = assign_global_offsets(new_headers, next_offset, latest_micros)
        log.append(
            messages.dropDuplicates(MESSAGE_KEY).join(offsets, MESSAGE_KEY),
            f"from-{next_offset}",
        )


def merge_topic_partitions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge a topic's partitions into one log with contiguous offsets, preserving per-partition order.

    Each message is written once, with its source partition and offset. Later runs append only new messages.
    """
    log = AppendOnlyTable(
        spark, f"{resolve_job_folder(spark, folder)}/log", MERGED_LOG_SCHEMA
    )
    append_new_messages(log, read_table(spark, data_dir, "text_avro_messages"))
    payload_bytes = length("payload").alias("payload_bytes")
    return log.read().select(
        *MESSAGE_KEY, "msg_offset", "arrived_at", "ordered_at", payload_bytes
    )
