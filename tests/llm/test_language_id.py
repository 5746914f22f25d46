"""Tests for language identification: byte network gradients and accuracy on held-out texts."""

import random

import numpy as np
import pytest

from freightlens.llm import queries
from freightlens.llm.byte_network import WINDOW_BYTES, ByteNetwork, train_network
from freightlens.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["north"] * 200 + ["south", "east"] * 5
    rows = [{"text": generate_text(rng, 150, lang), "lang": lang} for lang in languages]
    rows += [
        {"text": generate_text(rng, 50)},
        {"lang": "silent"},
        {"text": "1 2 3", "lang": "numbers"},
    ]
    return fit_language_model(documents(spark, rows), max_documents=30, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (6, WINDOW_BYTES), np.uint8)
    labels = np.arange(6) % 3
    network = ByteNetwork(
        *(param.astype(float) for param in train_network(windows, labels, 1))
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            weights.flat[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )


def test_learns_rare_languages_from_small_sample(spark, model):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 20
    texts = [generate_text(rng, rng.randint(8, 200), lang) for lang in languages]
    predictions = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [predictions[n].lang_pred for n in range(len(texts))] == languages


def test_prediction_uses_entire_text(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 10_000)} {generate_text(rng, 30_000, 'south')}"
    row = identify_languages(
        documents(spark, [{"text": text, "lang": "north"}]), model
    ).first()
    assert row.lang_pred == "south" and 0.65 < row.score < 0.85


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    valid_doc = {"doc_id": None, "text": generate_text(random.Random(3), 60)}
    predictions = identify_languages(documents(spark, EDGE_CASE_TEXTS), model).collect()
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        0,
        1,
        2,
        3,
        4,
        5,
        7,
    }
    assert all(0 <= row.score <= 1 for row in predictions)

    input_df = documents(spark, [None, "", "12 + 3", valid_doc, valid_doc])
    filtered_df = filter_by_language_score(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert [row.text for row in filtered_df.collect()] == [valid_doc["text"]] * 2


def test_predicts_undetermined_without_training_labels(spark):
    unlabeled_df = documents(spark, ["some words"])
    assert identify_languages(
        unlabeled_df, fit_language_model(unlabeled_df)
    ).collect() == [(0, "und", 0.0)]


def test_held_out_accuracy_exceeds_threshold(spark, small_dir):
    ground_truth = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = (
        queries.document_languages(spark, small_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
