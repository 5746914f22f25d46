"""Tests for license detection with exact, edited, adjacent and missing notices."""

import random

import pytest

from freightlens.llm import queries
from freightlens.llm.license_templates import NOTICES, LicenseTemplate
from freightlens.llm.licenses import scan_licenses
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

# A synthetic license notice with 40 distinct words.
WORDS = [f"term{number}" for number in range(40)]
SYNTHETIC_TEMPLATES = [LicenseTemplate("invented", " ".join(WORDS))]


def collect_license_spans(spark, texts, *templates):
    rows_by_id = collect_by_doc_id(scan_licenses(documents(spark, texts), *templates))
    return [
        [
            (span.label, span.start, span.end, span.similarity)
            for span in rows_by_id[doc_id].spans
        ]
        for doc_id in sorted(rows_by_id)
    ]


def test_finds_all_phrase_occurrences_ignoring_case_and_punctuation(spark):
    texts = [
        "CC BY-NC cc_by\nnc",
        "x (Under the MIT-License)",
        "under the mit licenseé",
        "cc by",
    ]
    assert collect_license_spans(spark, texts) == [
        [("cc-by-nc", 0, 3, 1), ("cc-by-nc", 3, 6, 1)],
        [("mit", 1, 5, 1)],
        [],
        [],
    ]


def test_merges_nearby_alignment_diagonals_and_verifies_span_similarity(spark):
    variants = [
        [*WORDS[:10], "two", "more", *WORDS[10:25], *WORDS[26:]],
        [*WORDS[:20], "other", *WORDS[21:]],
        WORDS[:30],
        WORDS[20:] + WORDS[:20],
        [word if index % 5 else "other" for index, word in enumerate(WORDS)],
    ]
    result = collect_license_spans(
        spark,
        [" ".join(["intro", *words, "outro"]) for words in variants],
        SYNTHETIC_TEMPLATES,
    )
    assert result[:2] == [
        [("invented", 1, 42, 1 - 3 / 40)],
        [("invented", 1, 41, 1 - 1 / 40)],
    ]
    assert result[2:] == [[], [], []]


def test_detects_each_standard_notice_at_end_of_long_text(spark):
    filler = generate_text(random.Random(0), 30_000)
    result = collect_license_spans(
        spark, [f"{filler} {notice.text}" for notice in NOTICES]
    )
    for notice, spans in zip(NOTICES, result):
        assert (notice.label, 30_000, 1) in [
            (span[0], span[1], span[3]) for span in spans
        ]


def test_edge_case_texts_have_no_spans_and_rows_are_deduplicated(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *({"doc_id": doc_id, "text": "cc by nc"} for doc_id in (50, 50, None)),
    ]
    result = sorted(scan_licenses(documents(spark, rows)).collect())
    assert [row.n_words for row in result] == [0, 0, 0, 1, 0, 0, 1, 2, 1, 2_000, 3]
    assert [len(row.spans) for row in result] == [0] * len(EDGE_CASE_TEXTS) + [1]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="template needs"):
        scan_licenses(documents(spark, []), [LicenseTemplate("short", "two words")])


def test_license_report_matches_reference_sql(spark, small_dir):
    report = queries.license_report(spark, small_dir)
    reference_query = queries.reference_sql("base_license_places")
    assert_matches_sql(report.drop("labels", "score"), reference_query, small_dir)
    for row in report.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)
