"""Shuffle large numbers of small records by packing them into one binary value per bucket and batch."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freightlens.llm.arrays import (
    TextBuffer,
    binary_column,
    run_bounds,
    splitmix64_finalize,
)
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

BUCKET_BYTES = 16 << 20
PACKED_SCHEMA = "bucket int, records binary"

# A count of 0 marks a key already known to be a duplicate within its task.
_OCCURRENCE_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("count", "<u4")])

KeyExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def bucket_count(spark: SparkSession, total_bytes: float) -> int:
    """Return a bucket count that keeps buckets small and uses every shuffle partition."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(3 * partitions, math.ceil(total_bytes / BUCKET_BYTES))


def pack_records(
    records: np.ndarray, partition_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack records into one row per bucket, bucketed by their 64-bit ``partition_keys``."""
    bucket_ids = (partition_keys % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
            "records": binary_column(records.take(order), bounds * records.itemsize),
        }
    )


def unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    return TextBuffer(rows["records"].combine_chunks(), margin=0).data.view(dtype)


def find_duplicate_keys(
    rows: DataFrame, extract_keys: KeyExtractor, expected_keys: float
) -> DataFrame:
    """Return ``key`` and ``doc_id`` for every document containing a key that occurs more than once.

    ``extract_keys`` maps a task's batches to arrays of 64-bit keys and their document ids. Each
    array is pre-aggregated so that only one record per key is shuffled to that key's bucket, which
    prevents skew from hot keys. ``occurrences`` holds the total count on one row per key and is 0
    on the others.
    """
    num_buckets = bucket_count(
        rows.sparkSession, expected_keys * _OCCURRENCE_DTYPE.itemsize
    )

    def pack_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids in extract_keys(batches):
            if keys.size:
                records = _build_occurrence_records(keys, doc_ids)
                partition_keys = records["key"].copy()
                known_duplicates = np.flatnonzero(records["count"] == 0)
                partition_keys[known_duplicates] = splitmix64_finalize(
                    records["doc_id"][known_duplicates].view(np.uint64)
                )
                yield pack_records(records, partition_keys, num_buckets)

    return (
        rows.mapInArrow(pack_occurrences, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_filter_duplicate_keys, "key long, doc_id long, occurrences long")
    )


def _build_occurrence_records(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Build one record per key and document, storing each key's count on its first record."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    records = np.zeros(len(keys), _OCCURRENCE_DTYPE)
    records["key"], records["doc_id"] = keys, doc_ids
    records["count"][order[bounds[:-1]]] = np.diff(bounds)
    keep_mask = records["count"] > 0
    keep_mask[order[run_bounds(doc_ids[order])[:-1]]] = True
    return records.compress(keep_mask)


def _filter_duplicate_keys(rows: pa.Table) -> pa.Table:
    records = unpack_records(rows, _OCCURRENCE_DTYPE)
    order = np.argsort(records["key"])
    bounds = run_bounds(records["key"][order])
    totals = np.add.reduceat(records["count"][order], bounds[:-1], dtype=np.int64)
    occurrences = np.zeros(len(records), np.int64)
    occurrences[order[bounds[:-1]]] = totals
    is_duplicate = records["count"] == 0
    is_duplicate[order[np.repeat(totals > 1, np.diff(bounds))]] = True
    return pa.table(
        {
            "key": records["key"][is_duplicate].view(np.int64),
            "doc_id": records["doc_id"][is_duplicate],
            "occurrences": occurrences[is_duplicate],
        }
    )
