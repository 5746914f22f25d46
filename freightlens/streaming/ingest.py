"""Streaming ingestion of raw CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from freightlens.runtime import run_concurrently
from freightlens.sources.csv_records import (
    ACCEPTED,
    FILE_KEYS,
    REJECTED,
    REJECTED_SCHEMA,
    select_accepted_rows,
    validate_records,
    rejected_records,
    stage_records,
    list_source_tables,
)
from freightlens.sources.schemas import SOURCE_TABLES
from freightlens.sources.staging import StagingArea
from freightlens.sources.versioned import BatchLog
from freightlens.streaming.base import MicroBatchJob

QUARANTINE_TABLE = "quarantine"
_FILE_LOG_SCHEMA = (
    "source_table string, file_name string, loaded_rows long, rejected_rows long"
)


class CsvIngest(MicroBatchJob):
    """Appends records to the nine typed tables or a quarantine table, and logs row counts per file.

    Records are validated independently, so a file can span micro-batches in any order. Key
    constraints are not enforced. Each stored row retains its source ``file_name``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = {
            table_name: BatchLog(
                spark,
                f"{folder}/{table_name}",
                StructType(list(spec.schema)).add("file_name", "string"),
            )
            for table_name, spec in SOURCE_TABLES.items()
        }
        self.quarantine = BatchLog(
            spark, f"{folder}/{QUARANTINE_TABLE}", REJECTED_SCHEMA
        )
        self.file_log = BatchLog(
            spark, f"{folder}/file_log", StructType.fromDDL(_FILE_LOG_SCHEMA)
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with StagingArea(self.spark, "batch") as staging:
            staged = stage_records(validate_records(batch), staging)

            def append_to_table(table_name: str) -> None:
                if table_name == QUARANTINE_TABLE:
                    self.quarantine.write(rejected_records(staged), batch_id)
                else:
                    accepted_rows = select_accepted_rows(
                        staged, SOURCE_TABLES[table_name], "file_name"
                    )
                    self.tables[table_name].write(accepted_rows, batch_id)

            run_concurrently(
                self.spark,
                append_to_table,
                [*list_source_tables(staged), QUARANTINE_TABLE],
            )
            counts = staged.groupBy(*FILE_KEYS).agg(
                count_if(col("outcome") == ACCEPTED).alias("loaded_rows"),
                count_if(col("outcome") == REJECTED).alias("rejected_rows"),
            )
            self.file_log.write(counts, batch_id)

    def read(self) -> DataFrame:
        """Return loaded and rejected row counts per file, including header-only files."""
        totals = [F.sum(name).alias(name) for name in ("loaded_rows", "rejected_rows")]
        return self.file_log.read().groupBy(*FILE_KEYS).agg(*totals)
