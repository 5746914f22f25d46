"""Versioned Parquet tables with atomic commits, for jobs that may be interrupted at any point.

Spark's overwrite mode deletes the old files before the new ones are complete, and cannot write to
a path that it is reading. These tables write to new directories instead, then commit by writing
one small version file. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit
from pyspark.sql.types import StructType

from freightlens.sources.lookup import SLOT_COLUMN, LookupKey
from freightlens.sources.storage import ManagedDirectory, HadoopStorage

PARTITION_COLUMN = "period"
FULL_TABLE_PARTITION = "all"
#: A version remains readable until this many newer versions have been committed.
KEPT_VERSIONS = 20
#: A batch log compacts a size tier into one segment once the tier has this many segments.
MERGED_AT_ONCE = 8
SMALLEST_TIER_BYTES = 2**20


def month_partition(date_col: Column | str) -> Column:
    """Return the partition value for a date: ``yyyy-MM``, or ``undated`` if it is null."""
    return coalesce(date_format(date_col, "yyyy-MM"), lit("undated"))


def collect_partition_values(rows: DataFrame, period: Column) -> set[str]:
    """Collect the distinct partition values of ``rows``. Calendar periods keep the result small."""
    return {row[0] for row in rows.select(period).distinct().collect()}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the directory of each partition or segment, and the commit metadata."""

    number: int
    schema: dict[str, Any]
    folders: dict[str, str]
    notes: dict[str, Any]

    def periods_changed_since(self, base_version: TableVersion) -> set[str]:
        return {
            partition
            for partition, _ in self.folders.items() ^ base_version.folders.items()
        }


class _VersionedTableBase:
    """Manages a table's version files and deletes data that only expired versions reference."""

    def __init__(self, spark: SparkSession, folder: str, key: LookupKey | None) -> None:
        self.spark = spark
        self.folder = folder
        self._key = key
        self._storage = HadoopStorage(spark)
        self._last_needed: dict[ManagedDirectory, int] = {}

    def _version_file(self, version_number: int) -> str:
        return f"{self.folder}/versions/{version_number}.json"

    def version(self, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._storage.read_text(self._version_file(version_number)))
        )

    def latest(self) -> TableVersion | None:
        """Return the latest version, if any. Uses binary search, as version numbers have no gaps."""
        low, high = 0, 1
        while self._storage.exists(self._version_file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._storage.exists(self._version_file(mid)):
                low = mid
            else:
                high = mid
        return self.version(low) if low else None

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest commit's metadata value for ``name``, or ``default`` if it is missing."""
        current = self.latest()
        return current.notes.get(name, default) if current else default

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data directories that none of the last ``keep_versions`` versions references.

        A writer only cleans up its own output, so a retention job can use this to delete data left
        by earlier runs. Do not call it while a write is in progress.
        """
        current = self.latest()
        latest_number = current.number if current else 0
        retained_versions = map(
            self.version,
            range(max(latest_number - keep_versions, 0) + 1, latest_number + 1),
        )
        referenced_paths = {
            f"{self.folder}/{path}"
            for v in retained_versions
            for path in v.folders.values()
        }
        data_dirs = self._storage.entries(f"{self.folder}/data")
        stored_paths = (
            path for e in data_dirs for path in self._period_folders(e.path) or [e.path]
        )
        return [path for path in stored_paths if path not in referenced_paths]

    def _period_folders(self, path: str) -> list[str]:
        return [
            e.path
            for e in self._storage.entries(path)
            if e.name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        """Write ``rows`` to a new directory and return its path relative to the table root."""
        data_dir = self._storage.new_folder(f"{self.folder}/data")
        self._last_needed[data_dir] = 0
        writer = self._key.writer(rows) if self._key else rows.write
        writer.partitionBy(*partition_by).parquet(data_dir.path, mode="append")
        return data_dir.path.removeprefix(f"{self.folder}/")

    def _read(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{f}" for f in folders)
        )

    def _lookup(
        self, schema: StructType, folders: Iterable[str], keys_df: DataFrame
    ) -> DataFrame:
        table_df = self._read(
            StructType(list(schema)).add(SLOT_COLUMN, "integer"), folders
        )
        return self._key.find(table_df, keys_df)

    def _commit(
        self, schema: StructType, folders: dict[str, str], metadata: dict[str, Any]
    ) -> None:
        current = self.latest()
        version_number = current.number + 1 if current else 1
        version = TableVersion(version_number, schema.jsonValue(), folders, metadata)
        self._storage.create_atomically(
            self._version_file(version_number), json.dumps(asdict(version))
        )

        referenced_paths = {
            f"{self.folder}/{path.partition(f'/{PARTITION_COLUMN}=')[0]}"
            for path in folders.values()
        }
        for data_dir, last_referenced_version in list(self._last_needed.items()):
            if data_dir.path in referenced_paths:
                self._last_needed[data_dir] = version_number
            elif version_number - last_referenced_version > KEPT_VERSIONS:
                data_dir.remove()
                del self._last_needed[data_dir]


class VersionedTable(_VersionedTableBase):
    """A table that is overwritten in full or by partition and stays readable during writes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Column | None = None,
        key: LookupKey | None = None,
    ) -> None:
        super().__init__(spark, folder, key)
        self.period = period

    def current(self) -> TableVersion:
        if version := self.latest():
            return version
        raise FileNotFoundError(f"No table has been stored in {self.folder} yet")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        current = self.current()
        selected_partitions = current.folders if partitions is None else partitions
        folders = [
            folder
            for partition, folder in current.folders.items()
            if partition in selected_partitions
        ]
        return self._read(StructType.fromJson(current.schema), folders)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``, which should be materialized."""
        current = self.current()
        return self._lookup(
            StructType.fromJson(current.schema), current.folders.values(), keys_df
        )

    def by_period(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing: coalesce small partitions and split large ones across tasks."""
        return (
            rows.withColumn(PARTITION_COLUMN, self.period)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        arranged: bool = False,
        **metadata: Any,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``.

        A listed partition that receives no rows is emptied. ``metadata`` is committed atomically
        with the data, so it can record exactly which input the table reflects. Rows of a
        partitioned table are first rebalanced with ``by_period``, unless ``arranged`` is true.
        """
        if self.period is None:
            new_folders = {FULL_TABLE_PARTITION: self._write(rows)}
        else:
            partitioned_df = (rows if arranged else self.by_period(rows)).withColumn(
                PARTITION_COLUMN, self.period
            )
            paths = self._period_folders(
                f"{self.folder}/{self._write(partitioned_df, PARTITION_COLUMN)}"
            )
            new_folders = {
                p.rpartition("=")[2]: p.removeprefix(f"{self.folder}/") for p in paths
            }
        if partitions is not None and not new_folders.keys() <= set(partitions):
            raise ValueError(
                f"Rows lie outside the periods to replace: {sorted(new_folders)}"
            )
        current = self.latest()
        unchanged_folders = {}
        if current and partitions is not None:
            unchanged_folders = {
                name: path
                for name, path in current.folders.items()
                if name not in partitions
            }
        self._commit(rows.schema, unchanged_folders | new_folders, metadata)


class BatchLog(_VersionedTableBase):
    """An append-only table of batches with increasing IDs. Writes are idempotent per batch ID.

    Each batch is a segment. Before an append, older segments undergo size-tiered compaction, so
    their number stays small and a row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: LookupKey | None = None,
    ) -> None:
        super().__init__(spark, folder, key)
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, unless it is a replay of the latest one, and return the stored batch."""
        segments, segment_id = self._segments(), str(batch_id)
        if any(int(last_batch_id) > batch_id for last_batch_id in segments):
            raise ValueError(f"{self.folder} already holds batches after {batch_id}")
        if segment_id not in segments:
            segments = self._merged(segments) | {
                segment_id: self._write(rows.select(*self.schema.names))
            }
            self._commit(self.schema, segments, {})
        return self._read(self.schema, [segments[segment_id]])

    def read(self) -> DataFrame:
        return self._read(self.schema, self._segments().values())

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows from earlier batches whose key is in ``keys_df``.

        ``before`` is the current batch ID. ``keys_df`` should be materialized.
        """
        prior_folders = [
            folder
            for segment_id, folder in self._segments().items()
            if int(segment_id) < before
        ]
        return self._lookup(self.schema, prior_folders, keys_df)

    def _segments(self) -> dict[str, str]:
        """Return each segment's directory, keyed by the ID of its last batch."""
        current = self.latest()
        return current.folders if current else {}

    def _merged(self, segments: dict[str, str]) -> dict[str, str]:
        tiers = defaultdict(list)
        for segment_id, folder in segments.items():
            relative_size = max(
                self._storage.size(f"{self.folder}/{folder}") / SMALLEST_TIER_BYTES, 1
            )
            tiers[math.ceil(math.log(relative_size, MERGED_AT_ONCE))].append(segment_id)
        for segment_ids in tiers.values():
            if len(segment_ids) >= MERGED_AT_ONCE:
                rows = self._read(
                    self.schema,
                    [segments.pop(segment_id) for segment_id in segment_ids],
                )
                segments[max(segment_ids, key=int)] = self._write(
                    rows.hint("rebalance")
                )
        return segments
