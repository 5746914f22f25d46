"""Tests for the block-max index against brute force, and for toxicity scores on held-out data."""

import random

import numpy as np
import pytest

from freightlens.llm import queries
from freightlens.llm.block_max import BlockMaxIndex
from freightlens.llm.toxicity import ToxicitySettings, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

# Synthetic placeholders for insults.
TOXIC_WORDS = [f"grr{letter}" for letter in "abcdef"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("k", [1, 10, 5_000])
def test_index_returns_exact_top_k_and_breaks_ties_by_row(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 3, (1_500, 25)) * (rng.random((1_500, 25)) < 0.1)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 25, block_size=8)
    for row in range(100):
        similarities = (dense @ dense[row]).round(12)
        expected = [
            candidate
            for candidate in np.argsort(-similarities, kind="stable")[:k]
            if similarities[candidate]
        ]
        actual, scores = index.nearest(vectors[row], k)
        assert actual.tolist() == expected and scores == pytest.approx(
            similarities[expected]
        )


def test_toxic_words_anywhere_raise_score_and_edge_cases_score_low(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 80)} {' '.join(rng.sample(TOXIC_WORDS, 3 * (n % 5 == 0)))}"
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    unlabelled_texts = [
        f"{generate_text(rng, 40_000)} “GRRA”, grrb!",
        generate_text(rng, 500),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark,
        [*texts, *unlabelled_texts, {"doc_id": 0, "text": texts[0]}, {"doc_id": None}],
    )
    scored_df = score_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), ToxicitySettings(200)
    )
    actual = collect_by_doc_id(scored_df)

    assert scored_df.count() == docs_df.count()
    assert actual[300].score > 0.9 and actual[300].terms == ["grra", "grrb"]
    assert [
        (neighbour.doc_id % 5, neighbour.toxic) for neighbour in actual[300].evidence
    ] == [(0, 1)] * 3
    assert all(
        0 < actual[n].score < 0.05
        for n in (None, *range(301, 300 + len(unlabelled_texts)))
    )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_score_is_constant_with_too_few_labels(spark, labels, toxic):
    scored_df = score_toxicity(
        documents(spark, ["a b", None]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    (score,) = {row.score for row in scored_df.collect()}
    assert 0 < score < 1 and (score > 0.5) == toxic


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted, score = np.array(
        held_out_df["toxic", "predicted", "score"].collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)
