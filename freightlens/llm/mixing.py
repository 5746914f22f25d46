"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in hash order, repeated as needed to reach its target, and
split into blocks of equal word count. The root of the tree holds every source's exact block quota.
Each node splits its blocks between two halves of its shard range with one hypergeometric draw, so
every shard is an unbiased sample of the mix while the totals stay exact. Each shard takes its
allocation from a permutation of each source's blocks and shuffles its documents independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from freightlens.llm.arrays import ranges
from freightlens.llm.expressions import NON_WHITESPACE_PATTERN, text_or_empty
from freightlens.runtime import register_module_by_value
from freightlens.sources.staging import StagingArea

register_module_by_value(__name__)

MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
MAX_BLOCKS = 500_000_000

# Weights by source, or a function of all source names (sorted by code point, null last).
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Iterable[float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, capped at ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: float = 2
    block_words: int = 16_384
    blocks_per_shard: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) <= 0
        ):
            raise ValueError(
                "The share cannot be negative, and the other sizes must be positive"
            )


@dataclass(frozen=True)
class Mix:
    """A sampled mixture of sources.

    ``sizes`` has ``doc_id``, ``size``, ``source``, ``source_size`` and ``target`` per document.
    ``draws`` has ``doc_id``, ``size``, ``epoch``, ``shard`` and ``shuffle_key`` per sampled copy.
    """

    sizes: DataFrame
    draws: DataFrame

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one full row per sampled copy, grouped by shard and shuffled within each shard."""
        rows = documents.select("doc_id", struct(documents["*"]).alias("row"))
        sampled = (
            rows.repartition("doc_id")
            .dropDuplicates(["doc_id"])
            .join(self.draws, "doc_id")
        )
        shuffled = sampled.repartition("shard").sortWithinPartitions(
            "shard", "shuffle_key"
        )
        return shuffled.select("row.*")


def mix_sources(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample whole documents so each source's word count is within half a document of its target.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and blank
    texts have size 0 and are never sampled. Rows are deduplicated by id, and null ids are dropped.
    The result is deterministic for the same rows and seed. More than ``MAX_SOURCES`` sources raises
    ``ValueError``, because the targets are computed on the driver.
    """
    spark = documents.sparkSession
    word_count = regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN)).cast("long")
    with StagingArea(spark, "mixing") as staging:
        sizes = staging.result(
            documents.select(
                "doc_id", struct(word_count.alias("size"), "source").alias("row")
            )
            .filter(col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(F.max("row").alias("row"))
            .select("doc_id", "row.*")
        )
        sources = _plan_sources(sizes, weights, settings)
        sources_df = broadcast(
            spark.createDataFrame(sources).withColumnRenamed("source", "name")
        )
        sizes = sizes.join(sources_df, col("source").eqNullSafe(col("name")))

        targets = sources["target"].to_numpy()
        block_words = max(settings.block_words, math.ceil(targets.sum() / MAX_BLOCKS))
        quotas = np.ceil(targets / block_words).astype(np.int64)
        samples = _uses(sizes, settings).withColumn(
            "block", expr(f"place div {block_words}")
        )
        draws = samples.join(
            assign_blocks_to_shards(spark, quotas, settings), ["source_no", "block"]
        ).select(
            *("doc_id", "size", "epoch", "shard"),
            xxhash64("doc_id", "epoch", lit(settings.seed)).alias("shuffle_key"),
        )
        sizes = sizes.select("doc_id", "size", "source", "source_size", "target")
        return Mix(sizes, staging.result(draws))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[float]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    word_budget = Fraction(settings.share) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [0.0] * len(sizes)
    active_sources = (
        source for source, exact_weight in enumerate(exact_weights) if exact_weight
    )
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / exact_weights[source]
    ):
        target = min(
            word_budget * exact_weights[source] / remaining_weight,
            Fraction(settings.max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        word_budget = word_budget - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, settings: MixSettings
) -> DataFrame:
    """Assign each (``source_no``, ``block``) to a ``shard``. Shard sizes differ by at most one block."""
    num_shards = math.ceil(quotas.sum() / settings.blocks_per_shard)
    rng = np.random.default_rng(settings.seed)
    # A multiplier coprime to a source's quota gives a permutation of its blocks.
    multipliers = np.array(
        [_random_coprime(quota, rng) for quota in quotas.tolist()], np.int64
    )
    shifts = rng.integers(0, quotas + 1)

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_allocation(
                    quotas, num_shards, shard, settings.seed
                )
                source_ids = np.arange(len(quotas)).repeat(counts)
                slots = ranges(offsets, counts)
                blocks = (
                    slots * multipliers[source_ids] + shifts[source_ids]
                ) % quotas[source_ids]
                yield pa.record_batch(
                    {
                        "source_no": source_ids,
                        "block": blocks,
                        "shard": np.full(len(blocks), shard),
                    }
                )

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "source_no long, block long, shard long"
    )


def compute_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree and return per-source block counts for earlier shards and for this shard.

    Each node's draw is seeded by its shard range, so tasks get the same result without coordination.
    """
    total_blocks = int(quotas.sum())
    low = 0
    high = num_shards
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        mid = (low + high) // 2
        left_capacity = (
            mid * total_blocks // num_shards - low * total_blocks // num_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < mid:
            high, counts = mid, left_counts
        else:
            low = mid
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _random_coprime(modulus: int, rng: np.random.Generator) -> int:
    while modulus > 1:
        candidate = int(rng.integers(1, modulus))
        if math.gcd(candidate, modulus) == 1:
            return candidate
    return 1


def _plan_sources(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> pa.Table:
    sources = (
        sizes.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("stripes")
        )
        .limit(MAX_SOURCES + 1)
        .toArrow()
        .sort_by("source")
    )
    if sources.num_rows > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; group them into fewer before mixing"
        )
    names = sources["source"].to_pylist()
    raw_weights = (
        weights(names)
        if callable(weights)
        else (weights.get(name, 0) for name in names)
    )
    source_weights = [weight for _, weight in zip(names, raw_weights, strict=False)]
    targets = compute_capped_targets(
        sources["source_size"].to_pylist(), source_weights, settings
    )
    sources = sources.append_column("target", pa.array(targets, pa.float64()))
    return sources.append_column("source_no", pa.array(np.arange(len(names))))


def _uses(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per sampled copy, with its ``epoch`` and word offset in its source (``place``).

    The running total for a source of n documents is computed over sqrt(n) hash buckets (stripes),
    so no window partition holds an entire source.
    """
    doc_hash = xxhash64("doc_id", lit(settings.seed))
    striped = sizes.filter("size > 0").withColumn(
        "stripe", pmod(doc_hash, col("stripes"))
    )
    stripe_offsets = (
        striped.groupBy("source_no", "stripe")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "end",
            F.sum("words").over(Window.partitionBy("source_no").orderBy("stripe")),
        )
        .select(
            "source_no", "stripe", (col("end") - col("words")).alias("stripe_start")
        )
    )
    stripe_window = Window.partitionBy("source_no", "stripe").orderBy(
        doc_hash, "doc_id"
    )
    return (
        striped.join(stripe_offsets, ["source_no", "stripe"])
        .withColumn(
            "before",
            col("stripe_start") + F.sum("size").over(stripe_window) - col("size"),
        )
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("int(target / source_size)")))
        )
        .withColumn("place", col("epoch") * col("source_size") + col("before"))
        .filter(col("place") + col("size") / 2 <= col("target"))
    )
