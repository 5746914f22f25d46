"""Approximate nearest neighbour search using stable projections and a kd-tree (Sun et al., 2014).

Vectors are projected onto a few random Gaussian directions, so the ratio of projected to true
squared distance follows a chi-square distribution. A query visits points in order of projected
distance and computes exact distances on the original vectors. It stops once any point as close as
its current k-th neighbour would already have been visited, with the configured confidence.

The top levels of the tree partition the points across tasks. A query searches its own cell first,
and is then routed only to the cells that the stopping criterion cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from freightlens.llm.kd_tree import KdIndex, KdTree, squared_distances
from freightlens.runtime import broadcast_model, register_module_by_value
from freightlens.sources.staging import StagingArea

register_module_by_value(__name__)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    Each of the ``k`` true neighbours is found with probability at least ``confidence``. The top
    levels of the tree are fitted on at most ``sample_size`` vectors, but every vector is indexed.
    A task gets at most roughly ``block_rows`` points and as many queries, regardless of data skew.
    """

    k: int = 10
    projections: int = 12
    confidence: float = 0.98
    block_rows: int = 8192
    sample_size: int = 200_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.k < 1 or self.projections < 2 or self.projections % 2:
            raise ValueError(
                "Need a positive k and a positive, even number of projections"
            )
        if not 0 < self.confidence < 1:
            raise ValueError("The confidence must lie between 0 and 1")

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the random projection, summing per row so results do not depend on batching."""
        rng = np.random.default_rng(self.seed)
        directions = rng.standard_normal((self.projections, vectors.shape[1]))
        return np.column_stack(
            [(vectors * direction).sum(axis=1) for direction in directions]
        )

    def stretch(self) -> float:
        """Return the chi-square quantile at ``confidence``, bounding squared-distance distortion."""
        low, high = 0.0, 100.0 + 10 * self.projections
        for _ in range(60):
            half_mid = (low + high) / 4
            series_sum = sum(
                half_mid**i / math.factorial(i) for i in range(self.projections // 2)
            )
            meets_confidence = 1 - math.exp(-half_mid) * series_sum >= self.confidence
            low, high = (
                (low, 2 * half_mid) if meets_confidence else (2 * half_mid, high)
            )
        return high


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and Euclidean ``distance`` for each query's top k.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and returns all
    candidates if there are fewer than k. Distances are exact, with ties broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, contain a null
    or non-finite value, or differ from the most common dimension. Rows are deduplicated by id.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    with StagingArea(spark, "neighbours") as staging:
        vectors = staging.scratch(_limit_duplicate_vectors(vectors, settings.k + 1))
        dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
        dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
        has_expected_dim = size("embedding") == dim
        vectors, queries = vectors.filter(has_expected_dim), queries.filter(
            has_expected_dim
        )

        load_tree = broadcast_model(spark, _fit_cells(vectors, n_vectors, settings))
        points, queries = (
            staging.scratch(_with_cell(df, load_tree, settings))
            for df in (vectors, queries)
        )
        n_parts = ceil(count("*") / settings.block_rows).alias("parts")
        cells = staging.scratch(points.groupBy("cell").agg(n_parts))
        n_blocks = max(1, math.ceil(queries.count() / settings.block_rows))

        unbounded_queries = queries.withColumn("bound", lit(math.inf))
        same_cell_matches = _search_cells(
            points, unbounded_queries, cells, n_blocks, settings
        )
        same_cell_matches = staging.scratch(_top_k(same_cell_matches, settings.k))
        bounds = same_cell_matches.filter(col("rank") == settings.k).select(
            "query_id", "square"
        )
        bounded_queries = queries.join(bounds.toDF("vec_id", "bound"), "vec_id", "left")
        routed_queries = _expand_to_candidate_cells(
            bounded_queries.fillna(math.inf, "bound"), load_tree, settings
        )
        candidates = same_cell_matches.drop("rank").union(
            _search_cells(points, routed_queries, cells, n_blocks, settings)
        )
        distance = sqrt("square").alias("distance")
        return staging.result(
            _top_k(candidates, settings.k).select(
                "query_id", "rank", "vec_id", distance
            )
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return (
        df.select(col("vec_id").cast("long"), vector.cast("array<double>"))
        .filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector; larger ids lose every tie-break."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= max_copies)
        .drop("place")
    )


def _embedding_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack(batch["embedding"].to_numpy(zero_copy_only=False))


def _fit_cells(vectors: DataFrame, n_vectors: int, settings: SearchSettings) -> KdTree:
    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"embedding": list(settings.project(_embedding_matrix(batch)))}
            )

    if not n_vectors:
        return KdTree(np.empty((0, settings.projections)), 0)
    sample_ids = (
        vectors.select("vec_id").orderBy(xxhash64("vec_id")).limit(settings.sample_size)
    )
    sample = vectors.join(broadcast(sample_ids), "vec_id", "left_semi")
    points = _embedding_matrix(
        sample.mapInArrow(project_batches, "embedding array<double>").toArrow()
    )
    return KdTree(
        points, min(n_vectors // settings.block_rows, len(points) // 16).bit_length()
    )


def _with_cell(
    df: DataFrame, load_tree: Callable[[], KdTree], settings: SearchSettings
) -> DataFrame:
    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = load_tree()
        for batch in batches:
            cells = tree.leaves_of(settings.project(_embedding_matrix(batch)))
            yield batch.append_column("cell", pa.array(cells))

    return df.mapInArrow(
        assign_cells, "vec_id long, embedding array<double>, cell long"
    )


def _expand_to_candidate_cells(
    queries: DataFrame, load_tree: Callable[[], KdTree], settings: SearchSettings
) -> DataFrame:
    """Replicate each query to all other cells not pruned by ``bound``, its squared k-th distance."""
    distortion = settings.stretch()

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = load_tree()
        for chunk in (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            cell_sq_dists = np.array(
                [
                    tree.gaps(point)
                    for point in settings.project(_embedding_matrix(chunk))
                ]
            )
            is_candidate = (
                cell_sq_dists <= distortion * chunk["bound"].to_numpy()[:, None]
            )
            is_candidate[np.arange(len(chunk)), chunk["cell"].to_numpy()] = False
            cells = pa.array(
                [np.flatnonzero(row) for row in is_candidate], pa.list_(pa.int64())
            )
            yield chunk.select(["vec_id", "embedding", "bound"]).append_column(
                "cell", cells
            )

    schema = "vec_id long, embedding array<double>, bound double, cell array<long>"
    return queries.mapInArrow(route_queries, schema).withColumn("cell", explode("cell"))


def _search_cells(
    points: DataFrame,
    queries: DataFrame,
    cells: DataFrame,
    n_blocks: int,
    settings: SearchSettings,
) -> DataFrame:
    """Cogroup each query block with every partition of its target cells and search each pair."""
    distortion = settings.stretch()

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("vec_id"), n_buckets)

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), n_buckets - 1))

    def search_cogroup(points: pa.Table, queries: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if points.num_rows and queries.num_rows:
            results += _search_part(
                points.sort_by("vec_id"), queries, settings, distortion
            )
        columns = [np.concatenate(column) for column in zip(*results, strict=True)]
        return pa.table(columns, names=["query_id", "vec_id", "square"])

    def group_by_tile(df: DataFrame, part: Column, block: Column):
        df = df.join(cells.toDF(*cells.columns), "cell")
        df = df.withColumn("part", part).withColumn("block", block).drop("parts")
        return df.groupBy("cell", "part", "block")

    return (
        group_by_tile(points, hash_bucket(col("parts")), explode_buckets(lit(n_blocks)))
        .cogroup(
            group_by_tile(
                queries, explode_buckets(col("parts")), hash_bucket(lit(n_blocks))
            )
        )
        .applyInArrow(search_cogroup, "query_id long, vec_id long, square double")
    )


def _search_part(
    points: pa.Table, queries: pa.Table, settings: SearchSettings, distortion: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's id with the ids and squared distances of its top k in this partition."""
    ids = points["vec_id"].to_numpy()
    vectors = _embedding_matrix(points)
    query_vectors = _embedding_matrix(queries)
    index = KdIndex(settings.project(vectors))
    query_ids = queries["vec_id"].to_pylist()
    bounds = queries["bound"].to_pylist()
    query_columns = (query_ids, bounds, query_vectors, settings.project(query_vectors))
    for query_id, bound, query_vector, projected_query in zip(
        *query_columns, strict=True
    ):
        top_ids = np.empty(0, np.int64)
        top_sq_dists = np.empty(0)
        for rows, projected_sq_dists in index.nearest_first(projected_query):
            if projected_sq_dists[0] > distortion * bound:
                break
            rows = rows[
                (projected_sq_dists <= distortion * bound) & (ids[rows] != query_id)
            ]
            exact_sq_dists = squared_distances(vectors[rows], query_vector)
            top_ids = np.append(top_ids, ids[rows[exact_sq_dists <= bound]])
            top_sq_dists = np.append(
                top_sq_dists, exact_sq_dists[exact_sq_dists <= bound]
            )
            order = np.lexsort((top_ids, top_sq_dists))[: settings.k]
            top_ids = top_ids[order]
            top_sq_dists = top_sq_dists[order]
            if len(top_ids) == settings.k:
                bound = top_sq_dists[-1]
        yield np.full(len(top_ids), query_id), top_ids, top_sq_dists


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("square", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
