"""Link matching group members without materializing pairs or loading a large group into one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    concat,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from freightlens.llm.arrays import run_bounds, rebatch_by_key
from freightlens.runtime import register_module_by_value
from freightlens.sources.staging import StagingArea

register_module_by_value(__name__)

ANCHORS_PER_GROUP = 4

# A matcher takes a block's rows and returns a predicate that compares one row with several others.
Test = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], Test]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_load: int,
    staging: StagingArea,
) -> DataFrame:
    """Return edges (``doc_id``, ``label``) with the same connectivity as each group's matching pairs.

    ``members`` has ``group``, ``doc_id`` and ``load``. ``payloads`` has the columns that
    ``matcher`` reads, keyed by ``doc_id``.

    Each group is split into blocks of about ``block_load``. A few anchors are replicated to every
    block, so a large duplicate cluster is connected in linear time. Only members outside the
    largest connected component are then compared with the other blocks, so no link is missed.
    """

    def label_tiles(assignments: DataFrame) -> DataFrame:
        partitioned = assignments.join(payloads, "doc_id").repartition("tile")
        return partitioned.sortWithinPartitions("tile", "turn", "doc_id").mapInArrow(
            lambda batches: _connect_tiles(batches, matcher),
            "group long, doc_id long, load long, blocks long, label long",
        )

    is_anchor = array_contains("anchors", col("doc_id"))
    block_ids = when(is_anchor, _all_buckets("blocks")).otherwise(
        array(_hash_bucket("blocks"))
    )
    assignments = (
        members.join(staging.scratch(_summarize_groups(members)), "group")
        .withColumn("blocks", ceil(col("total_load") / block_load))
        .withColumn("block", explode(block_ids))
        .select(
            *("group", "doc_id", "load", "blocks", col("doc_id").alias("label")),
            xxhash64("group", "block").alias("tile"),
            (~is_anchor).alias("turn"),
            lit(False).alias("visitor"),
        )
    )
    labelled = staging.scratch(label_tiles(assignments))
    edges = labelled.select("doc_id", "label")

    multi_block = labelled.filter("blocks > 1")
    if multi_block.isEmpty():
        return edges
    return edges.union(
        label_tiles(_build_probe_tiles(multi_block, block_load, staging)).select(
            "doc_id", "label"
        )
    )


def _summarize_groups(members: DataFrame) -> DataFrame:
    """Compute ``total_load`` per ``group`` and sample a few members by hash as its ``anchors``."""
    anchors = [
        min_by("doc_id", xxhash64("doc_id", lit(seed)))
        for seed in range(ANCHORS_PER_GROUP)
    ]
    return members.groupBy("group").agg(
        F.sum("load").alias("total_load"), array(*anchors).alias("anchors")
    )


def _build_probe_tiles(
    multi_block: DataFrame, block_load: int, staging: StagingArea
) -> DataFrame:
    """Bucket the members outside a group's largest component and pair each bucket with each block."""
    largest_components = (
        multi_block.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "label"))["label"].alias("core"),
            ceil((F.sum("load") - F.max("load")) / block_load).alias("parties"),
        )
        .filter("parties > 0")
    )

    def assign_tile(bucket: Column, block: Column, is_probe: bool) -> Column:
        tile = xxhash64("group", bucket, block)
        return struct(tile.alias("tile"), lit(is_probe).alias("visitor"))

    build_tiles = transform(
        _all_buckets("parties"),
        lambda bucket: assign_tile(bucket, _hash_bucket("blocks"), False),
    )
    probe_tiles = transform(
        _all_buckets("blocks"),
        lambda block: assign_tile(_hash_bucket("parties"), block, True),
    )
    tiles = when(col("label") == col("core"), build_tiles).otherwise(
        concat(build_tiles, probe_tiles)
    )
    assignments = multi_block.join(staging.scratch(largest_components), "group").select(
        *multi_block.columns, inline(tiles)
    )
    return assignments.withColumn("turn", ~col("visitor"))


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col))


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _connect_tiles(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        is_match = matcher(batch)
        labels = batch["label"].to_numpy().copy()
        is_probe = batch["visitor"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            _label_components(
                labels[start:end],
                np.count_nonzero(is_probe[start:end]),
                start,
                is_match,
            )
        output = batch.select(["group", "doc_id", "load", "blocks"])
        yield output.append_column("label", pa.array(labels))


def _label_components(
    labels: np.ndarray, num_probes: int, row_offset: int, is_match: Test
) -> None:
    """Relabel each connected component of a tile in place with the label of its first row.

    The first ``num_probes`` rows are compared with the remaining rows. If there are no probe rows,
    all rows are compared pairwise. Pairs already in the same component are skipped.
    """
    for row in range(num_probes or len(labels) - 1):
        start = num_probes or row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if not candidates.size:
            continue
        matches = candidates[is_match(row_offset + row, row_offset + candidates)]
        if matches.size:
            in_component = (labels == labels[row]) | (
                labels == labels[matches, None]
            ).any(axis=0)
            labels[in_component] = labels[in_component.argmax()]
