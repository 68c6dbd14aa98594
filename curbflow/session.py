"""Spark session defaults tuned for these jobs.

The settings do not affect results: every job produces the same output in a user-supplied session.
"""

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a cluster, keep streaming state off-heap in RocksDB and upload only its changelog.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, the parallel garbage collector is much faster, and the default checkpoint file manager
# spawns a process for every file rename.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("curbflow")
    if master:
        builder = builder.master(master)
    deployment_settings = (
        LOCAL_SETTINGS if master and master.startswith("local") else CLUSTER_SETTINGS
    )
    return builder.config(
        map={**SETTINGS, **deployment_settings, **(settings or {})}
    ).getOrCreate()
