"""Isolation forests over daily series, based on Liu, Ting and Zhou, "Isolation Forest" (2008).

Each tree randomly splits a sample of days to isolate them. Anomalies are isolated after few
splits and score near 1; normal days score below about 0.5.

Each series is processed in a single Spark task, which builds all of its trees together, level by
level. Rows are sorted by date first, so random sampling does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freightlens.operators.timeseries import DATE_COLUMN
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

#: A standardized feature that varies less than this within a node is treated as constant there.
MIN_FEATURE_RANGE = 1e-9
#: Rows are scored against all trees in blocks of this size, so the working set fits in CPU cache.
DAYS_PER_BLOCK = 64


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 200
    sample_size: int = 256
    seed: int = 42


class _Forest(NamedTuple):
    """A forest stored as three arrays, each with one full binary tree per row in heap order.

    ``cut`` is the split threshold. It is infinite for an unsplit node, which routes all samples to
    its left child. Every path thus ends on the last level, which holds its ``path_length``.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray


_TREE_SCHEMA = (
    "tree int, feature array<int>, cut array<double>, path_length array<double>"
)


def isolation_scores(
    days: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit a forest to the ``features`` arrays of each series, and replace them with ``raw_score``.

    A forest is larger than its training data, so fitting and scoring run in the same task.
    """

    def fit_and_score(series: pa.Table) -> pa.Table:
        series = series.sort_by(DATE_COLUMN)
        return _score_series(series, _build_forest(_points(series), settings))

    return days.groupBy(*keys).applyInArrow(fit_and_score, _scored_schema(days))


def fit_forests(
    days: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit a forest per series and return one row per tree, to be stored for scoring new data."""

    def fit(series: pa.Table) -> pa.Table:
        forest = _build_forest(_points(series.sort_by(DATE_COLUMN)), settings)
        columns = {key: pa.repeat(series[key][0], settings.trees) for key in keys}
        columns["tree"] = np.arange(settings.trees, dtype=np.int32)
        return pa.table(
            columns | {name: list(rows) for name, rows in forest._asdict().items()}
        )

    schema = StructType([*days.select(*keys).schema, *StructType.fromDDL(_TREE_SCHEMA)])
    return (
        days.select(*keys, DATE_COLUMN, "features")
        .groupBy(*keys)
        .applyInArrow(fit, schema)
    )


def score_with_forests(
    days: DataFrame, forests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace ``features`` with ``raw_score`` from the series' stored forest; null without one."""

    def score(series: pa.Table, trees: pa.Table) -> pa.Table:
        if not series.num_rows or not trees.num_rows:
            return _score_series(series, None)
        trees = trees.sort_by("tree")
        return _score_series(
            series, _Forest(*(_to_matrix(trees[name]) for name in _Forest._fields))
        )

    cogrouped = days.groupBy(*keys).cogroup(forests.groupBy(*keys))
    return cogrouped.applyInArrow(score, _scored_schema(days))


def _scored_schema(days: DataFrame) -> StructType:
    return StructType(list(days.drop("features").schema)).add("raw_score", "double")


def _score_series(series: pa.Table, forest: _Forest | None) -> pa.Table:
    scores = _score(_points(series), forest) if forest else [None] * series.num_rows
    return series.drop_columns("features").append_column(
        "raw_score", pa.array(scores, "float64")
    )


def _to_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    return arrays.combine_chunks().flatten().to_numpy().reshape(len(arrays), -1)


def _points(series: pa.Table) -> np.ndarray:
    return _to_matrix(series["features"])


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of splits needed to isolate one of ``n_samples`` points."""
    harmonic = np.log(np.maximum(n_samples - 1, 1)) + np.euler_gamma
    return np.where(
        n_samples > 2, 2 * harmonic - 2 * (n_samples - 1) / n_samples, n_samples - 1.0
    )


def _build_forest(points: np.ndarray, settings: ForestSettings) -> _Forest:
    rng = np.random.default_rng(settings.seed)
    n_trees = settings.trees
    sample_size = min(settings.sample_size, len(points))
    row_idx = np.concatenate(
        [rng.permutation(len(points))[:sample_size] for _ in range(n_trees)]
    )
    # The nodes of a level are numbered across all trees; node n has children 2n and 2n + 1.
    node = np.repeat(np.arange(n_trees), sample_size)
    split_counts = np.zeros(len(row_idx))
    features, thresholds = [], []
    for level in range(max(math.ceil(math.log2(sample_size)), 1)):
        feature, threshold = _choose_splits(
            points, row_idx, node, n_trees << level, rng
        )
        features.append(feature.reshape(n_trees, -1))
        thresholds.append(threshold.reshape(n_trees, -1))
        split_counts += np.isfinite(threshold[node])
        node = 2 * node + (_values(points, row_idx, feature[node]) > threshold[node])

    path_length = np.zeros(n_trees << len(thresholds))
    path_length[node] = split_counts + _average_path_length(np.bincount(node)[node])
    expected_length = max(_average_path_length(np.array(sample_size)), 1)
    return _Forest(
        np.hstack(features),
        np.hstack(thresholds),
        path_length.reshape(n_trees, -1) / expected_length,
    )


def _choose_splits(
    points: np.ndarray,
    row_idx: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a random non-constant feature per node and a uniform threshold within its range."""
    feature = np.zeros(n_nodes, np.int32)
    threshold = np.full(n_nodes, np.inf)
    needs_split = np.bincount(node, minlength=n_nodes) > 1
    pending = np.flatnonzero(needs_split)
    candidates = rng.permuted(
        np.tile(np.arange(points.shape[1]), (len(pending), 1)), axis=1
    )
    while candidates.size:
        is_active = needs_split[node]
        row_idx = row_idx[is_active]
        node = node[is_active]
        feature[pending] = candidates[:, 0]
        values = _values(points, row_idx, feature[node])
        low = np.full(n_nodes, np.inf)
        high = np.full(n_nodes, -np.inf)
        np.minimum.at(low, node, values)
        np.maximum.at(high, node, values)
        can_split = high[pending] - low[pending] > MIN_FEATURE_RANGE
        split_nodes = pending[can_split]
        threshold[split_nodes] = rng.uniform(low[split_nodes], high[split_nodes])
        needs_split[split_nodes] = False
        pending = pending[~can_split]
        candidates = candidates[~can_split, 1:]
    return feature, threshold


def _score(points: np.ndarray, forest: _Forest) -> np.ndarray:
    n_trees, n_internal_nodes = forest.cut.shape
    levels = [
        slice(2**n - 1, 2 ** (n + 1) - 1) for n in range(n_internal_nodes.bit_length())
    ]
    splits = [
        (forest.feature[:, level].ravel(), forest.cut[:, level].ravel())
        for level in levels
    ]
    scores = np.empty(len(points))
    for row_idx in np.array_split(
        np.arange(len(points)), math.ceil(len(points) / DAYS_PER_BLOCK)
    ):
        node = np.arange(n_trees)
        for feature, threshold in splits:
            node = 2 * node + (
                _values(points, row_idx[:, None], feature[node]) > threshold[node]
            )
        scores[row_idx] = 2 ** -forest.path_length.take(node).mean(axis=1)
    return scores


def _values(points: np.ndarray, row_idx: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Return ``points[row_idx, feature]``, using a flat index for speed."""
    return points.take(row_idx * points.shape[1] + feature)
