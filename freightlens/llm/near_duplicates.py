"""Near-duplicate detection with a multi-index Hamming join (Norouzi et al., 2012) on MinHash.

1. Deduplicate documents with identical shingle sets, keeping the smallest ``doc_id``.
2. Split signatures into chunks. By the pigeonhole principle, two signatures within the Hamming
   radius have a chunk with few mismatches; enumerating those gives them a common index key.
3. Group signatures that share a key and lie within the radius into connected components.
4. Within each component, verify pairs within the radius by exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, first, lit

from freightlens.llm.arrays import (
    TextBuffer,
    binary_column,
    lengths_to_offsets,
    splitmix64_finalize,
    split_batches_by_bytes,
)
from freightlens.llm.batch_size import configure_arrow_batch_size
from freightlens.llm.components import connected_components
from freightlens.llm.exchange import find_duplicate_keys
from freightlens.llm.expressions import select_document_bytes
from freightlens.llm.group_links import Matcher, Test, link_within_groups
from freightlens.llm.minhash import MinHash
from freightlens.operators.frames import filter_by_keys
from freightlens.runtime import register_module_by_value
from freightlens.sources.staging import StagingArea

register_module_by_value(__name__)

SHINGLES_PER_LOAD = 1000
_SHINGLE_SET_KEYS = ("n_shingles", "checksum", "second_checksum")


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 500
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Matches are transitive, and ``component_id`` is the smallest id in the cluster. Null, empty or
    blank texts have no shingles and never match. Rows with a null id are dropped, and duplicate
    input rows produce duplicate output rows. ``block_size`` is the number of typical-length
    documents a task compares at a time; it does not affect the result.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = select_document_bytes(documents)
    with StagingArea(documents.sparkSession, "near-duplicates") as staging:
        signatures = staging.scratch(_compute_signatures(texts, minhash))
        distinct_sets = staging.scratch(
            signatures.filter("n_shingles > 0")
            .groupBy(*_SHINGLE_SET_KEYS)
            .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
        )
        neighbourhoods = hamming_neighbourhoods(
            distinct_sets, minhash, block_size, staging
        )
        members = staging.scratch(
            neighbourhoods.join(distinct_sets, "doc_id").select(
                col("component_id").alias("group"),
                ceil(col("n_shingles") / SHINGLES_PER_LOAD).alias("load"),
                "doc_id",
                "signature",
            )
        )
        payloads = members.select("doc_id", "signature").join(
            filter_by_keys(texts, members, "doc_id"), "doc_id"
        )
        edges = link_within_groups(
            members, payloads, _jaccard_matcher(minhash), block_size, staging
        )
        set_components = distinct_sets.join(
            connected_components(edges, staging), "doc_id", "left"
        ).select(
            *_SHINGLE_SET_KEYS, coalesce("component_id", "doc_id").alias("component_id")
        )
        non_blank_docs = signatures.filter("n_shingles > 0").join(
            staging.scratch(set_components), list(_SHINGLE_SET_KEYS)
        )
        blank_docs = signatures.filter("n_shingles = 0").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return staging.result(
            non_blank_docs.select("doc_id", "n_shingles", "component_id").union(
                blank_docs
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all columns, for the smallest ``doc_id`` in each near-duplicate cluster."""
    representatives = near_duplicate_groups(documents, minhash).filter(
        "doc_id = component_id"
    )
    retained_docs = documents.join(
        representatives, documents["doc_id"] == representatives["doc_id"], "left_semi"
    )
    return retained_docs.dropDuplicates(["doc_id"])


def hamming_neighbourhoods(
    signatures: DataFrame, minhash: MinHash, block_size: int, staging: StagingArea
) -> DataFrame:
    """Connect signatures within the Hamming radius, returning ``doc_id`` and ``component_id``."""
    signatures = signatures.select("doc_id", "signature")

    def extract_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            keys = minhash.keys(_signature_matrix(batch, minhash))
            yield keys.ravel(), batch["doc_id"].to_numpy().repeat(keys.shape[1])

    shared_keys = find_duplicate_keys(
        signatures, extract_keys, signatures.count() * len(minhash.key_places())
    )
    shared_keys = staging.scratch(shared_keys.select("key", "doc_id"))
    # Near-duplicates share most of their keys. Merging buckets with the same minimum doc_id into
    # one group compares each such pair only a few times instead of once per key.
    key_groups = staging.scratch(
        shared_keys.groupBy("key").agg(F.min("doc_id").alias("group"))
    )
    members = shared_keys.join(key_groups, "key").select("group", "doc_id").distinct()
    members = staging.scratch(members.withColumn("load", lit(1).cast("long")))
    edges = link_within_groups(
        members, signatures, _hamming_matcher(minhash), block_size, staging
    )
    return connected_components(edges, staging)


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the size, 128-bit checksum and MinHash signature of each text's shingle set."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, sizes = minhash.shingle_sets(batch["text"])
            has_shingles = sizes > 0
            starts = lengths_to_offsets(sizes)[:-1][has_shingles]
            checksums = np.zeros((2, len(sizes)), np.uint64)
            checksums[:, has_shingles] = np.add.reduceat(
                [shingles, splitmix64_finalize(shingles)], starts, axis=1
            )
            signatures = minhash.signatures(shingles, starts)
            signatures = binary_column(
                signatures, lengths_to_offsets(has_shingles) * 2 * minhash.hashes
            )
            columns = [batch["doc_id"], sizes, *checksums.view(np.int64), signatures]
            yield pa.record_batch(
                columns, names=["doc_id", *_SHINGLE_SET_KEYS, "signature"]
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, checksum long, second_checksum long, signature binary",
    )


def _signature_matrix(batch: pa.RecordBatch, minhash: MinHash) -> np.ndarray:
    return (
        TextBuffer(batch["signature"], margin=0)
        .data.view("<u2")
        .reshape(-1, minhash.hashes)
    )


def _hamming_matcher(minhash: MinHash) -> Matcher:
    radius = minhash.radius

    def matcher(batch: pa.RecordBatch) -> Test:
        signatures = _signature_matrix(batch, minhash)
        return (
            lambda row, candidates: (signatures[candidates] != signatures[row]).sum(
                axis=1
            )
            <= radius
        )

    return matcher


def _jaccard_matcher(minhash: MinHash) -> Matcher:
    hamming_matcher = _hamming_matcher(minhash)
    numerator, denominator = (
        Fraction(minhash.threshold).limit_denominator().as_integer_ratio()
    )

    def matcher(batch: pa.RecordBatch) -> Test:
        is_within_radius, shingle_sets = hamming_matcher(batch), []
        for chunk in split_batches_by_bytes([batch]):
            shingles, counts = minhash.shingle_sets(chunk["text"])
            shingle_sets += np.split(shingles, lengths_to_offsets(counts)[1:-1])
        sizes = np.array([len(shingles) for shingles in shingle_sets])

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = is_within_radius(row, candidates) & (
                np.minimum(sizes[candidates], sizes[row]) > 0
            )
            candidates = candidates[is_match]
            if candidates.size:
                candidate_shingles = np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
                is_shared = (
                    shingle_sets[row].take(
                        shingle_sets[row].searchsorted(candidate_shingles), mode="clip"
                    )
                    == candidate_shingles
                )
                intersection = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                union = sizes[row] + sizes[candidates] - intersection
                is_match[is_match] = denominator * intersection >= numerator * union
            return is_match

        return is_similar

    return matcher
