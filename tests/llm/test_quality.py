"""Tests for quality metrics against a Python reference, and for filtering low-quality text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from freightlens.llm import queries
from freightlens.llm.quality import (
    fit_and_evaluate_quality,
    fit_language_profiles,
    jensen_shannon,
    evaluate_quality,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(0)
    rows = [
        {"text": generate_text(rng, 300, lang), "lang": lang}
        for lang in [*SYLLABLES] * 30
    ]
    # Synthetic data: a third of all rows are duplicates of one spam document.
    rows += [{"text": "buy now " * 300, "lang": "north"}] * 45
    return fit_language_profiles(
        documents(spark, [*rows, {"lang": "silent"}, {"text": " "}])
    )


def reference_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(spark, references):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "🎉",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "\x85",
    ]
    texts = [*EDGE_CASE_TEXTS, "x x x x", generate_text(rng, 60_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 900))) for _ in range(60)]
    actual = collect_by_doc_id(evaluate_quality(documents(spark, texts), references))
    assert [actual[n][1:7] for n in range(len(texts))] == [
        reference_quality_metrics(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual.values())


@pytest.mark.parametrize(
    ("counts", "shares", "bits"),
    [
        ([2, 6], [0.25, 0.75], 0),
        ([5, 0], [0.0, 1.0], 1),
        ([3, 0], [0.5, 0.5], 1.5 - 0.75 * math.log2(3)),
    ],
)
def test_jensen_shannon_matches_known_values(spark, counts, shares, bits):
    divergence = jensen_shannon(lit(counts), lit(sum(counts)), lit(shares))
    assert spark.range(1).select(divergence).first()[0] == pytest.approx(bits)


def test_language_profiles_contain_common_words(references):
    assert [profile.lang for profile in references] == sorted(SYLLABLES)
    for profile in references:
        assert set(SYLLABLES[profile.lang]) <= set(profile.words)
        assert [sum(profile.word_shares), sum(profile.class_shares)] == pytest.approx(
            [1, 1]
        )


def test_keeps_prose_and_rejects_low_quality_text_that_passes_base_rules(
    spark, references
):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 15
    clean_texts = [
        generate_text(rng, rng.choice((50, 80, 2_000)), lang) for lang in languages
    ]
    words = generate_text(rng, 400).split()
    # Synthetic data: deliberately corrupted prose.
    corrupted_texts = [
        " ".join(words).upper(),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(str(rng.getrandbits(30)) for _ in words),
    ]
    actual = sorted(
        evaluate_quality(
            documents(spark, clean_texts + corrupted_texts), references
        ).collect()
    )
    assert not any(row.base_failed for row in actual)
    assert [row.kept for row in actual] == [True] * len(clean_texts) + [False] * len(
        corrupted_texts
    )
    assert [row.reference_lang for row in actual[: len(clean_texts)]] == languages


def test_falls_back_to_per_row_base_rules_without_profiles(spark):
    docs_df = documents(
        spark,
        [{"doc_id": None, "text": generate_text(random.Random(3), 60)}] * 2 + ["short"],
    )
    assert sorted(row.kept for row in evaluate_quality(docs_df, []).collect()) == [
        False,
        True,
        True,
    ]


def test_fit_and_evaluate_matches_separate_calls(spark):
    rng = random.Random(4)
    docs = [
        {"text": generate_text(rng, 100, lang), "lang": lang}
        for lang in [*SYLLABLES] * 5
    ]
    docs = documents(spark, [*docs, *EDGE_CASE_TEXTS])
    assert collect_by_doc_id(fit_and_evaluate_quality(docs)) == collect_by_doc_id(
        evaluate_quality(docs, fit_language_profiles(docs))
    )


def test_filtered_evaluation_plan_has_no_python_udf_or_shuffle(
    spark, tiny_dir, references, capsys
):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    evaluate_quality(docs_df, references).filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert not [
        keyword for keyword in ("Python", "Arrow", "Exchange") if keyword in plan
    ]
    assert plan.count("xxhash64") == 1


def test_report_matches_reference_sql_and_labels(spark, small_dir):
    report_df = queries.quality_verdicts(spark, small_dir)
    sql = queries.reference_sql("base_quality_measures")
    assert_matches_sql(report_df.select(report_df.columns[:7]), sql, small_dir)
    labelled_df = report_df.join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    keep_rates_df = (
        labelled_df.filter("not base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1
