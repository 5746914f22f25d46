"""Tests for each corpus pipeline stage, and for every report on empty input tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from freightlens.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    apply_random_edits,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    rows = [
        {"text": generate_text(rng, 200, lang), "lang": lang, "source": f"site{n % 4}"}
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    injected_texts = [
        rows[0]["text"],
        apply_random_edits(rng, rows[3]["text"], 2),
        generate_text(rng, 30_000),
    ]
    injected_texts += [
        f"{generate_text(rng, 100)} {passage}",
        f"{passage} {generate_text(rng, 100)}",
    ]
    rows += [{"doc_id": 100 + n, "text": text} for n, text in enumerate(injected_texts)]
    rows += [
        {"doc_id": 200 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [{"doc_id": 5, **rows[5]}, {"doc_id": None, **rows[6]}]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    source_df = docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, deduplicated, cleaned = (
        {row.doc_id: row.text for row in result} for result in results[:3]
    )

    assert filtered.keys() >= {
        *range(60),
        *range(100, 105),
    } and not filtered.keys() & range(200, 206)
    assert filtered.keys() - deduplicated.keys() == {100, 101, None} and len(
        results[1]
    ) == len(deduplicated)
    assert all(
        cleaned[doc_id] == deduplicated[doc_id] for doc_id in (*range(60), 102, 103)
    )
    assert cleaned[104] == deduplicated[104].removeprefix(passage)
    assert all(
        row.n_chars == len(row.text) and row.text == cleaned[row.doc_id]
        for row in results[3]
    )
    packed_counts = Counter(piece.doc_id for piece in results[4] if piece.start == 0)
    assert (
        packed_counts == Counter(row.doc_id for row in results[3])
        and max(packed_counts.values()) == 2
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        results[4]
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.license_report,
        queries.source_mix,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.embedding_neighbours,
        queries.near_copies,
        queries.document_languages,
        queries.packed_pieces,
        queries.formatted_chats,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path, report):
    for table in ("documents", "labels", "embeddings", "conversations"):
        empty_table = pq.read_table(f"{tiny_dir}/{table}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert report(spark, str(tmp_path)).collect() == []
