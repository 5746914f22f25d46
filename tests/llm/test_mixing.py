"""Tests for source mixing: target sizes, shard allocation and document sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from freightlens.llm import queries
from freightlens.llm.mixing import (
    MixSettings,
    compute_capped_targets,
    assign_blocks_to_shards,
    mix_sources,
    compute_shard_allocation,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def reference_capped_targets(sizes, weights, share=1.5, cap=2):
    capped = set()
    while True:
        remaining_budget = share * sum(sizes) - sum(cap * sizes[n] for n in capped)
        uncapped_weight = sum(w for n, w in enumerate(weights) if n not in capped)
        targets = [
            cap * sizes[n] if n in capped else remaining_budget * w / uncapped_weight
            for n, w in enumerate(weights)
        ]
        over_cap = {n for n, target in enumerate(targets) if target > cap * sizes[n]}
        if not over_cap:
            return targets
        capped |= over_cap


@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 5)), min_size=1))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert compute_capped_targets(sizes, weights, MixSettings(1.5)) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )


def test_blocks_are_assigned_once_and_shards_are_balanced(spark):
    quotas = [500, 0, 1, 36, 210]
    assignments = assign_blocks_to_shards(
        spark, np.array(quotas), MixSettings(blocks_per_shard=20)
    ).collect()
    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == blocks
    assert set(Counter(row.shard for row in assignments).values()) == {19, 20}


def test_shard_allocation_is_hypergeometric():
    allocations = [
        compute_shard_allocation(np.array([300, 700]), 10, 6, seed)[1][0]
        for seed in range(2_000)
    ]
    assert np.mean(allocations) == pytest.approx(30, rel=0.01)
    assert np.var(allocations) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_edge_case_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    source_names = ["hot"] * 6 + ["small", None, "unweighted"]
    rows = [
        {"text": "w " * rng.randint(1, 30), "source": rng.choice(source_names)}
        for _ in range(600)
    ]
    rows += [{"text": text, "source": "odd"} for text in EDGE_CASE_TEXTS] + [
        {"source": "blank"}
    ]
    rows += [{"doc_id": 0, **rows[0]}, {"doc_id": None, **rows[0]}]
    weights = {"hot": 1, "small": 9, None: 0.5, "odd": 9, "blank": 1}
    mix_settings = MixSettings(share=1.5, block_words=50, blocks_per_shard=8)
    mix, repartitioned_mix = (
        mix_sources(documents(spark, rows, num_partitions), weights, mix_settings)
        for num_partitions in (1, 4)
    )
    draws = mix.draws.collect()
    sizes = {row.doc_id: row for row in mix.sizes.collect()}
    assert sorted(draws) == sorted(repartitioned_mix.draws.collect())
    assert mix.sizes.count() == len(rows) - 2

    sampled_words = Counter()
    for draw in draws:
        sampled_words[sizes[draw.doc_id].source] += draw.size
    assert all(
        abs(sampled_words[row.source] - row.target) <= 15 for row in sizes.values()
    )
    assert (
        sampled_words["unweighted"] == sampled_words["blank"] == 0 < sampled_words[None]
    )
    draw_counts = Counter(draw.doc_id for draw in draws)
    assert max(draw_counts.values()) == 2

    mixed_df = mix.apply(documents(spark, rows))
    assert mixed_df.dtypes == documents(spark, []).dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == draw_counts


def test_report_assigns_source_weights_round_robin(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    sizes = {row.doc_id: len(row.text.encode().split()) for row in rows}
    source_names = sorted({row.source for row in rows})
    totals = [
        sum(sizes[row.doc_id] for row in rows if row.source == name)
        for name in source_names
    ]
    targets = reference_capped_targets(
        totals, [(3, 1, 2)[n % 3] for n in range(len(source_names))]
    )

    report = queries.source_mix(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in report} == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    for name, total, target in zip(source_names, totals, targets):
        source_rows = [row for row in report if row.source == name]
        assert all(
            (row.source_size, row.target) == (total, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
