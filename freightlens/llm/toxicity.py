"""Toxicity scoring with exact k-nearest neighbours over TF-IDF cosine similarity.

Toxicity usually depends on a few words, whose signal would be diluted over the full vocabulary,
so the vocabulary is limited to words associated with toxic examples. Neighbour votes are weighted
by similarity and calibrated to a probability using leave-one-out votes on the labelled examples.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from freightlens.llm.block_max import BlockMaxIndex, Vector
from freightlens.llm.expressions import (
    text_or_empty,
    filter_by_vocabulary,
    extract_words,
)
from freightlens.operators.frames import filter_by_keys
from freightlens.runtime import broadcast_model, register_module_by_value
from freightlens.sources.staging import StagingArea

register_module_by_value(__name__)

WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
SKETCH_WORDS, SKETCH_SIZE = 4, 3

_EVIDENCE_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]
)
_SCORED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("score", pa.float64()),
        ("terms", pa.list_(pa.string())),
        ("evidence", pa.list_(_EVIDENCE_TYPE)),
    ]
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training the toxicity classifier and scoring documents.

    ``max_examples`` (labelled rows, sampled by hash) and ``max_terms`` (vocabulary size) bound the
    size of the broadcast index. A term must be at least ``min_lift`` times as frequent in toxic
    examples as in non-toxic ones. ``neighbours`` is the number of examples that vote, and
    ``evidence`` is how many of the nearest are reported.
    """

    max_examples: int = 30_000
    max_terms: int = 2_000
    min_lift: float = 5
    neighbours: int = 25
    evidence: int = 3


class KnnToxicityClassifier:
    """A k-NN classifier over an index of labelled examples, calibrated with Platt scaling."""

    def __init__(
        self, examples: pa.Table, idf: Mapping[str, float], neighbours: int
    ) -> None:
        self._numbers = {term: term_id for term_id, term in enumerate(sorted(idf))}
        self._idf = np.array([idf[term] for term in sorted(idf)])
        self._neighbours = neighbours
        labels = examples["toxic"].to_numpy()
        self._base_rate = (labels.sum() + 0.5) / (len(labels) + 2)

        # Sort by term ids so similar examples share blocks, which keeps block-max bounds tight.
        vectors = [self._vector(terms.as_py()) for terms in examples["terms"]]
        order = sorted(range(len(vectors)), key=lambda row: vectors[row][0].tolist())
        vectors = [vectors[row] for row in order]
        self._doc_ids = examples["doc_id"].to_numpy()[order]
        self._labels = labels[order]
        self._index = BlockMaxIndex(vectors, len(idf))

        votes = np.array(
            [self._vote_without(row, vector) for row, vector in enumerate(vectors)]
        )
        unmatched = np.isnan(votes)
        self._rate_alone = (self._labels[unmatched].sum() + self._base_rate) / (
            unmatched.sum() + 1
        )
        self._curve = _fit_logistic(votes[~unmatched], self._labels[~unmatched])

    def judge(
        self, terms: Sequence[str], max_evidence: int
    ) -> tuple[float, list[tuple]]:
        """Return the toxicity probability and nearest examples for a text with these ``terms``."""
        rows, cosines = self._nearest(self._vector(terms), self._neighbours)
        if not len(rows):
            return self._rate_alone, []
        score = _sigmoid(self._curve @ (self._vote(rows, cosines), 1))
        top_rows = rows[:max_evidence]
        return score, list(
            zip(self._doc_ids[top_rows], cosines, self._labels[top_rows], strict=False)
        )

    def _vector(self, terms: Sequence[str]) -> Vector:
        counts = sorted(Counter(map(self._numbers.__getitem__, terms)).items())
        term_ids, counts = np.array(counts, np.int64).reshape(-1, 2).T
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return term_ids, weights / math.sqrt(weights @ weights or 1)

    def _nearest(self, vector: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        return self._index.nearest(vector, k) if len(vector[0]) else vector

    def _vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Return the similarity-weighted log odds of toxic versus non-toxic neighbours."""
        weights = cosines / (1.05 - cosines)
        toxic_weight = weights @ self._labels[rows]
        return math.log(
            (toxic_weight + self._base_rate)
            / (weights.sum() - toxic_weight + 1 - self._base_rate)
        )

    def _vote_without(self, excluded_row: int, vector: Vector) -> float:
        rows, cosines = self._nearest(vector, self._neighbours + 1)
        others = np.flatnonzero(rows != excluded_row)[: self._neighbours]
        return self._vote(rows[others], cosines[others]) if others.size else math.nan


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``terms`` and ``evidence`` for each row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other and null labels are ignored. Duplicate
    texts count as one example, which is toxic if any of its labels is. Document frequencies come
    from all documents. ``evidence`` lists the nearest examples with cosine similarities and labels.

    For a given model, a score depends only on the full text. A text that shares no term with any
    example, such as a null or empty one, gets the smoothed toxic rate of examples that have no
    neighbours, or 0.25 if there are no labels. Duplicate rows and null ids are scored normally.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    words = extract_words(lower("text"), WORD_PATTERN)
    with StagingArea(spark, "toxicity") as staging:
        sampled = broadcast(
            staging.scratch(_sample_examples(texts, labels, settings.max_examples))
        )
        labelled = texts.join(sampled, "doc_id").groupBy("doc_id", "toxic")
        labelled = labelled.agg(F.max("text").alias("text")).withColumn("words", words)
        vocabulary = _select_toxic_terms(
            _deduplicate_examples(labelled.drop("text"), staging), settings
        )

        matched_terms = filter_by_vocabulary("words", vocabulary).alias("terms")
        doc_terms = staging.result(
            texts.withColumn("words", words).select("doc_id", matched_terms)
        )
        examples = doc_terms.join(sampled, "doc_id").groupBy("doc_id", "toxic")
        examples = (
            examples.agg(F.max("terms").alias("terms")).toArrow().sort_by("doc_id")
        )
    idf = _compute_idf(doc_terms)
    load_model = broadcast_model(
        spark, KnnToxicityClassifier(examples, idf, settings.neighbours)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        fallback = model.judge([], settings.evidence)
        for batch in batches:
            term_lists = batch["terms"].to_pylist()
            predictions = [
                model.judge(terms, settings.evidence) if terms else fallback
                for terms in term_lists
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "score": [score for score, _ in predictions],
                "terms": [sorted(set(terms)) for terms in term_lists],
                "evidence": [evidence for _, evidence in predictions],
            }
            yield pa.record_batch(columns, _SCORED_SCHEMA)

    return doc_terms.mapInArrow(score_batches, from_arrow_schema(_SCORED_SCHEMA))


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    return (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .join(texts.select("doc_id", xxhash64("text").alias("draw")), "doc_id")
        .groupBy("draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy("draw")
        .limit(limit)
    )


def _deduplicate_examples(labelled: DataFrame, staging: StagingArea) -> DataFrame:
    """Drop examples whose bottom-k shingle sketch overlaps that of a lower ``doc_id``.

    A cluster of near-duplicates would otherwise correlate all of its words with its label.
    """

    def hash_shingle(_: Column, start: Column) -> Column:
        return xxhash64(
            *(get("words", start + offset) for offset in range(SKETCH_WORDS))
        )

    starts = F.slice("words", 1, greatest(size("words") - SKETCH_WORDS + 1, lit(1)))
    sketch = F.slice(
        sort_array(array_distinct(transform(starts, hash_shingle))), 1, SKETCH_SIZE
    )
    labelled = staging.scratch(labelled.withColumn("sketch", sketch))
    hashes = labelled.select("doc_id", explode("sketch").alias("hash"))
    first_occurrences = hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    duplicates = staging.scratch(
        hashes.join(first_occurrences, ["hash", "doc_id"], "left_anti")
    )
    return filter_by_keys(labelled, duplicates, "doc_id", "left_anti")


def _select_toxic_terms(labelled: DataFrame, settings: ToxicitySettings) -> list[str]:
    """Select words overrepresented in toxic examples, by lift and G-test significance."""
    total, toxic_count = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic_count or toxic_count == total:
        return []
    doc_freq = F.count("*")
    toxic_freq = F.sum("toxic")
    contingency_cells = [
        (toxic_freq, doc_freq, toxic_count),
        (doc_freq - toxic_freq, doc_freq, total - toxic_count),
        (toxic_count - toxic_freq, total - doc_freq, toxic_count),
        (
            total - toxic_count - doc_freq + toxic_freq,
            total - doc_freq,
            total - toxic_count,
        ),
    ]
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed * total / (row_total * col_total))
        ).otherwise(0.0)
        for observed, row_total, col_total in contingency_cells
    )
    meets_min_lift = (
        toxic_freq * (total - toxic_count)
        >= settings.min_lift * (doc_freq - toxic_freq) * toxic_count
    )
    top_terms = (
        labelled.select("toxic", explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(when(meets_min_lift, g_statistic).alias("strength"))
        .where(col("strength") >= 2 * math.log(total))
        .orderBy(desc("strength"), "word")
        .limit(settings.max_terms)
    )
    return [row["word"] for row in top_terms.collect()]


def _compute_idf(doc_terms: DataFrame) -> dict[str, float]:
    total = doc_terms.count()
    doc_freqs = (
        doc_terms.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    return {
        term: 1 + math.log((1 + total) / (1 + count))
        for term, count in doc_freqs.collect()
    }


def _fit_logistic(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, lightly regularized towards the identity."""
    inputs = np.column_stack([votes, np.ones(len(votes))])
    prior_mean = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the loss so that updates cannot overshoot.
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coef = prior_mean
    for _ in range(1000):
        coef = coef - inv_hessian @ (
            inputs.T @ (_sigmoid(inputs @ coef) - labels) + coef - prior_mean
        )
    return coef


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
