"""Format chat logs as training text, dropping partial snapshots of conversations.

Many systems log a conversation again after every turn, each time under a new id. Training on all
snapshots duplicates the early turns. A rolling hash over the turns fingerprints every prefix, and
an anti join drops conversations that are a prefix of a longer one. Implemented in pure Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from freightlens.llm.expressions import text_or_empty
from freightlens.operators.frames import is_broadcastable
from freightlens.sources.staging import StagingArea

_HASH_COLUMNS = ["fingerprint", "second_fingerprint"]
_PREFIX_KEYS = ["position", *_HASH_COLUMNS]
_CHUNK_KEYS = ["conv_id", "stretch"]
_UNNUMBERED_CHUNK = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering chat turns. Defaults to ChatML.

    A turn is ``open_turn``, role, ``after_role``, text, ``close_turn`` and ``after_turn``,
    concatenated. Turns with ``trained_role`` are the training targets.
    """

    open_turn: str = "<|im_start|>"
    after_role: str = "\n"
    close_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 10_000
) -> DataFrame:
    """Deduplicate conversations and render them with ``template``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The output has ``conv_id``,
    ``n_turns``, ``n_copies``, ``text``, ``trained_spans`` and ``part``.

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one. Among
    ``n_copies`` identical conversations, the smallest id is kept. Each trained span holds the
    zero-based ``start`` and ``end`` character offsets of a target turn's text and closing marker.

    A conversation with more than ``part_turns`` distinct turn numbers is never collected in a
    single task. It is compared as a whole, but returned as one row per range of ``part_turns`` turn
    numbers. ``part`` is the zero-based chunk index; turn counts and spans are local to each chunk.

    Turn numbers only define the order, with nulls last and ties broken by role and text. Null text
    is treated as empty, and a null role becomes ``unknown_role``. Duplicate rows count once, and
    rows with a null ``conv_id`` are dropped. Empty input yields no rows.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn")
    role = coalesce(col("role"), lit(template.unknown_role))
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    with StagingArea(turns.sparkSession, "chats") as staging:
        turns = _assign_chunks(
            turns.filter(col("conv_id").isNotNull()), part_turns, staging
        )
        turn_hashes = staging.scratch(_hash_turns(_index_turns(turns)))
        chunks = staging.scratch(_compute_chunk_offsets(turn_hashes))
        maximal = _find_maximal_conversations(
            staging.scratch(_compute_prefix_hashes(turn_hashes, chunks))
        )
        deduped_chunks = chunks.join(maximal, "conv_id").select(
            *_CHUNK_KEYS, "part", "n_copies"
        )
        deduped_chunks = staging.result(deduped_chunks)
    return _render_turns(
        _index_turns(
            turns.join(_broadcast_if_small(deduped_chunks), _CHUNK_KEYS),
            "part",
            "n_copies",
        ),
        template,
    )


def _broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    return broadcast(staged_df) if is_broadcastable(staged_df) else staged_df


def _assign_chunks(
    turns: DataFrame, part_turns: int, staging: StagingArea
) -> DataFrame:
    """Add ``stretch``, a chunk id in turn order, with at most ``part_turns`` turn numbers each."""
    turn_counts = turns.select("conv_id", "turn").distinct().groupBy("conv_id").count()
    long_conversations = staging.result(turn_counts.filter(col("count") > part_turns))
    chunk_id = coalesce(floor(col("turn") / part_turns), lit(_UNNUMBERED_CHUNK))
    return turns.join(
        _broadcast_if_small(long_conversations), "conv_id", "left"
    ).select(
        *turns.columns,
        when(col("count").isNull(), 0).otherwise(chunk_id).alias("stretch"),
    )


def _index_turns(turns: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Deduplicate turns and add ``seat``, the zero-based index in the chunk, in one shuffle."""
    turn = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    passthrough_aggs = [F.max(name).alias(name) for name in passthrough_cols]
    return (
        turns.groupBy(_CHUNK_KEYS)
        .agg(sort_array(collect_set(turn)).alias("turns"), *passthrough_aggs)
        .select(
            *_CHUNK_KEYS, *passthrough_cols, posexplode("turns").alias("seat", "turn")
        )
        .select(*_CHUNK_KEYS, *passthrough_cols, "seat", "turn.role", "turn.text")
    )


def _hash_turns(indexed_turns: DataFrame) -> DataFrame:
    """Hash each turn to 128 bits to avoid shuffling text when comparing conversations."""
    content = (length("role"), "role", "text")
    hashes = [xxhash64(lit(name), *content).alias(name) for name in _HASH_COLUMNS]
    return indexed_turns.select(*_CHUNK_KEYS, "seat", *hashes)


def _cumulative_window() -> WindowSpec:
    return (
        Window.partitionBy(_CHUNK_KEYS)
        .orderBy("seat")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_chunks_total(agg_expr: Column) -> Column:
    window = Window.partitionBy("conv_id").orderBy("stretch")
    return coalesce(
        agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _compute_chunk_offsets(turn_hashes: DataFrame) -> DataFrame:
    """Return each chunk's index (``part``), turn offset (``before``) and conversation ``length``."""
    chunk_sizes = turn_hashes.groupBy(_CHUNK_KEYS).count()
    return chunk_sizes.select(
        *_CHUNK_KEYS,
        _preceding_chunks_total(count("*")).alias("part"),
        _preceding_chunks_total(F.sum("count")).alias("before"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("length"),
    )


def _compute_prefix_hashes(turn_hashes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute an order-sensitive 128-bit hash of the conversation prefix ending at each turn.

    The rolling hash is computed per chunk, seeded with the combined hash of the preceding chunks.
    """
    hashes = (
        turn_hashes.join(chunks, _CHUNK_KEYS)
        .withColumn("position", col("before") + col("seat") + 1)
        .withColumns({name: xxhash64("position", name) for name in _HASH_COLUMNS})
    )
    chunk_hashes = hashes.groupBy(_CHUNK_KEYS).agg(
        *(bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    )
    seed = struct(
        *(_preceding_chunks_total(bit_xor(name)).alias(name) for name in _HASH_COLUMNS)
    )
    rolling = [
        bit_xor(name)
        .over(_cumulative_window())
        .bitwiseXOR(col("start")[name])
        .alias(name)
        for name in _HASH_COLUMNS
    ]
    return hashes.join(
        chunk_hashes.select(*_CHUNK_KEYS, seed.alias("start")), _CHUNK_KEYS
    ).select(
        "conv_id",
        (col("position") == col("length")).alias("is_last"),
        "position",
        *rolling,
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides are deduplicated on the join key first, so common prefixes do not skew the join.
    """
    conversations = prefixes.filter("is_last").groupBy(_PREFIX_KEYS)
    conversations = conversations.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("not is_last").select(_PREFIX_KEYS).distinct()
    return conversations.join(proper_prefixes, _PREFIX_KEYS, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    body = concat("text", lit(template.close_turn))
    header = concat(lit(template.open_turn), "role", lit(template.after_role))
    end = F.sum(length("rendered")).over(_cumulative_window()) - len(
        template.after_turn
    )
    span = struct((col("end") - length(body)).alias("start"), "end")
    rendered = sort_array(collect_list(struct("seat", "rendered")))["rendered"]
    spans = collect_list(when(col("role") == template.trained_role, span))
    return (
        turns.withColumn("rendered", concat(header, body, lit(template.after_turn)))
        .withColumn("end", end)
        .groupBy(*_CHUNK_KEYS, "part", "n_copies")
        .agg(
            count("*").alias("n_turns"),
            array_join(rendered, "").alias("text"),
            sort_array(spans).alias("trained_spans"),
        )
        .select("conv_id", "n_turns", "n_copies", "text", "trained_spans", "part")
    )
