"""Arrow batch size configuration for text processing."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    Spark's default allows 64 MB batches, and several copies of each are held off-heap by the
    executor and its Python worker. Rows above the limit are not split, and results are unaffected.
    The setting is left on the session because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
