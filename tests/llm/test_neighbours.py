"""Tests for nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from freightlens.llm import queries
from freightlens.llm.kd_tree import KdIndex
from freightlens.llm.neighbours import SearchSettings, nearest_neighbours


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        dict.fromkeys(("cell", "rank", "bound", "place"), lit("extra"))
    )


def compute_recall(results, vectors, query_ids):
    """Validate the ranks and distances, then return recall@10."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, distance in sorted(results):
        neighbours_by_query[query_id].append((distance, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert sorted(neighbours_by_query) == sorted(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == 10
        nearest = ids[
            np.lexsort((ids, np.linalg.norm(points - vectors[query_id], axis=1)))
        ]
        hits += len(
            set(nearest[nearest != query_id][:10])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (10 * len(query_ids))


def test_kd_tree_yields_all_points_in_distance_order():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 4)).round(1)
    query = rng.normal(size=4)
    points[:1_000] = points[0]
    indices, squared_distances = map(
        np.concatenate, zip(*KdIndex(points, 8).nearest_first(query))
    )
    assert sorted(indices) == list(range(3_000))
    assert squared_distances.tolist() == sorted(np.square(points - query).sum(axis=1))


def test_stopping_threshold_is_chi_square_quantile():
    assert SearchSettings(projections=6, confidence=0.95).stretch() == pytest.approx(
        12.5916, abs=1e-4
    )


def test_recall_is_high_with_many_cells_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16)) * 3
    points = centres[rng.integers(0, 20, 1_500)] + rng.normal(size=(1_500, 16))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), SearchSettings(block_rows=64)
    ).collect()
    assert compute_recall(results, vectors, range(0, 1_500, 10)) >= 0.97
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [
        (20, [1.0, 1.0]),
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
        (21, [2.0, 1.0]),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id <= 20"))
    assert sorted(neighbours_df.collect()) == [(20, 1, 21, 1.0), (20, 2, 22, 1.0)]


def test_report_has_high_recall(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet")[
        "vec_id", "embedding"
    ].collect()
    results = queries.embedding_neighbours(spark, medium_dir).collect()
    assert (
        compute_recall(
            results, dict(rows), [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
        )
        >= 0.95
    )
