"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freightlens.sources.versioned import VersionedTable


def build_checkpointed_writer(
    stream: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint under ``folder``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available data and terminates, which suits scheduled jobs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream.writeStream.options(
        checkpointLocation=f"{folder}/checkpoint"
    ).trigger(**trigger)


def thin_copies(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, ahead of a stateful deduplication.

    Stateful deduplication has no map-side combine, so a heavily duplicated row would skew the
    shuffle toward the one task that handles its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether ``table`` already includes the batch, based on its committed ``batch_id``."""
    return table.note("batch_id", default=-1) >= batch_id


def upsert_totals(
    table: VersionedTable,
    increments: DataFrame,
    group_keys: Sequence[str],
    partitions: Collection[str],
    batch_id: int,
) -> None:
    """Add a batch's ``increments`` to the totals in ``partitions`` and commit with its ``batch_id``."""
    measure_fields = [
        field for field in increments.schema if field.name not in group_keys
    ]
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    ]
    totals = (
        table.read(partitions)
        .unionByName(increments)
        .groupBy(*group_keys)
        .agg(*sum_exprs)
    )
    table.replace(totals, partitions, batch_id=batch_id)


class MicroBatchJob(ABC):
    """Base class for jobs that apply each micro-batch of a stream to stored tables.

    The tables and the checkpoint are both stored under ``folder``, which must be on shared
    storage. A new job with the same ``folder`` resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        writer = build_checkpointed_writer(
            self.prepare(stream), self.folder, trigger_interval
        )
        return writer.foreachBatch(self.apply_batch).start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Initialize any state required before the first batch and transform the input stream."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current stored result."""
