"""Measure the records an action reads, using Spark's stage metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_records_read_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run `action` and return the input record count of each stage that reads files or cached data."""
    jvm_sc = spark._jsc.sc()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    action()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, jvm_sc.dagScheduler().nextStageId()),
    )
    return [
        count
        for stage in stages
        if (count := jvm_sc.statusStore().lastStageAttempt(stage).inputRecords())
    ]
