"""SparkSession setup for the CLI, tests and notebooks."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Share the codegen cache across a job's many plans, including those in streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, listing files on the driver is faster than a listing job. Even small writes
# benefit from parallelism, because creating each partition's file dominates the write time.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.buffer.pageSize": "4m",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every local file it creates.
    LOCAL_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; leave `master` unset under spark-submit.

    The settings only affect performance. Job results do not depend on the session configuration.
    """
    builder = SparkSession.builder.appName("peerlake").config(map=COMMON_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
