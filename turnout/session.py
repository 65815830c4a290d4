"""SparkSession builders and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance settings that affect query plans but never results.
TUNING_SETTINGS = {
    # One club can hold a large share of any table, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Attendance compresses to about a byte per row, so even a megabyte is worth parallelising.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

SETTINGS = {
    **TUNING_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every expression significantly slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stages are short in local mode, so their fixed overhead dominates the run time.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("turnout").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in local mode."""
    shuffle_settings = {"spark.sql.shuffle.partitions": str(cores)}
    return build_session(
        f"local[{cores}]", {**LOCAL_SETTINGS, **shuffle_settings, **(settings or {})}
    )
