"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from freightlens.llm import queries
from freightlens.llm.components import connected_components
from freightlens.llm.minhash import MinHash
from freightlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from freightlens.sources.staging import StagingArea
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_clusters(texts, width, threshold):
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if (overlap := len(x & y))
        and Fraction(overlap, len(x) + len(y) - overlap) >= threshold
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), cluster_id)
        for doc_id, cluster_id in components(shingles, edges).items()
    )


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(threshold=0.85, bits=4, chunk_errors=2)]
)
def test_signatures_within_hamming_radius_always_share_a_key(minhash):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**minhash.bits, (300, minhash.hashes)).astype(
        np.uint16
    )
    chunks = np.array_split(np.arange(minhash.hashes), minhash.chunks)
    perturbed = signatures.copy()
    for row in perturbed:
        # Worst case: exceed the per-chunk error limit by one in as many chunks as the radius allows.
        positions = [
            rng.choice(chunk, minhash.chunk_errors + 1, replace=False)
            for chunk in chunks
        ]
        row[rng.permutation(np.concatenate(positions))[: minhash.radius]] ^= 1
    assert (minhash.keys(signatures) == minhash.keys(perturbed)).any(axis=1).all()


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"), [(3, "0.85", 500), (5, "0.8", 7)]
)
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, width, threshold, block_size
):
    rng = random.Random(width)
    original = generate_text(rng, 200)
    chain = [generate_text(rng, 200, "south")]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS",
        "É",
        long_text,
        apply_random_edits(rng, long_text, 9),
    ]
    texts += [*chain, *[original] * 30]
    texts += [apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(90)]
    rng.shuffle(texts)

    minhash = MinHash(width, float(threshold))
    actual = near_duplicate_groups(
        documents(spark, texts), minhash, block_size
    ).collect()
    assert sorted(actual) == brute_force_clusters(
        dict(enumerate(texts)), width, Fraction(threshold)
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = zip("aabb", (100, 85, 100, 84))
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 2)) for prefix, size in sizes
    ]
    clusters_df = near_duplicate_groups(documents(spark, texts), MinHash(3, 0.85))
    assert sorted(clusters_df.collect()) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_report_matches_brute_force(spark, tiny_dir):
    texts = dict(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_clusters(texts, 3, Fraction("0.85"))
    ]
    assert sorted(queries.near_copies(spark, tiny_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(random.Random(3), 100)
    docs_df = documents(
        spark, [None, None, *({"doc_id": n, "text": text} for n in (7, 7, 8, None))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 7]


def test_connected_components_match_reference_with_graph_contraction(spark):
    rng = random.Random(4)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((1_000, n) for n in range(500, 600))]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    with StagingArea(spark, "graph") as staging:
        edges_df = spark.createDataFrame(edges, "x long, y long")
        actual = connected_components(edges_df, staging, task_links=100).collect()
    assert sorted(actual) == sorted(
        components({n for edge in edges for n in edge}, edges).items()
    )
