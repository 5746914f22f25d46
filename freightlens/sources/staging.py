"""Intermediate tables materialized on shared storage, so that they survive executor loss."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from freightlens.runtime import new_work_dir, session_settings
from freightlens.sources.storage import HadoopStorage

# Shuffle files are not needed once a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StagingArea:
    """A dedicated directory for the intermediate Parquet tables of one job.

    Use it as a context manager. Scratch tables are deleted on exit. Result tables are retained,
    since the DataFrames that the job returns read from them.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_work_dir(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> StagingArea:
        parent, _, name = self._folder.rpartition("/")
        self._scratch = HadoopStorage(self._spark).new_folder(
            parent, f"{name}-scratch-"
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self._scratch.remove()

    def scratch(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as a temporary table that is deleted when the context exits."""
        return self._store(
            df, f"{self._scratch.path}/{next(self._numbers)}", partition_by
        )

    def result(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as a table that remains readable after the context exits."""
        return self._store(df, f"{self._folder}/{next(self._numbers)}", partition_by)

    def _store(
        self, df: DataFrame, path: str, partition_by: tuple[str, ...]
    ) -> DataFrame:
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
