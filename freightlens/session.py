"""SparkSession factory with default tuning for freightlens jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and memory usage, never results.
SPARK_TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reports share operators, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Delete checkpoint files when their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording the call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("freightlens").config(
        map={**SPARK_TUNING_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
