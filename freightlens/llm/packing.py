"""Order-preserving packing of documents into training sequences using dynamic programming.

The corpus is sorted by ``doc_id`` and split into runs of a few megabytes. Within a run, cut points
minimize total padding plus a penalty for each cut inside a document. Runs depend only on the data,
not on its partitioning, so reruns and task retries produce the same sequences.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    get,
    length,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from freightlens.llm.arrays import (
    TextBuffer,
    binary_column,
    ranges,
    run_bounds,
    rebatch_by_key,
)
from freightlens.llm.batch_size import configure_arrow_batch_size
from freightlens.llm.expressions import nested_literal, select_document_bytes
from freightlens.llm.tokenizing import FragmentTokenizer, require_byte_level
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_SHARDS = 1 << 16
DRAWS_PER_SHARD = 16
PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Packing:
    """Sequence length and penalties for splitting a document, measured in padding tokens.

    Cuts at document boundaries have no penalty. Sentences can be cut every ``mid_sentence_step``
    tokens, so arbitrarily long ones still fit. ``end_id`` is appended to every document.
    """

    max_tokens: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    mid_sentence_penalty: int = 32
    mid_sentence_step: int = 32
    run_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.mid_sentence_step, self.run_bytes) < 1:
            raise ValueError(
                "max_tokens, mid_sentence_step and run_bytes must be positive"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    packing: Packing = Packing(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    Every token belongs to exactly one piece. ``start`` and ``length`` locate the piece within its
    document's ``doc_tokens`` tokens, and ``offset`` is its position in sequence ``sequence_id``.
    ``ids`` holds the token ids as little-endian 32-bit integers. Sequence ids increase in corpus
    order but are not consecutive. The tokenizer defaults to ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR`` and only needs to be readable on the driver.

    A null or empty text produces only ``end_id``. Rows with a null id are dropped. Duplicate rows
    are all packed and numbered by ``copy``; later copies follow all first occurrences in their run.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    require_byte_level(tokenizer_json)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the tokenizer's fragment cache.
        worker_cache = tokenizer_broadcast.value
        if "tokenizer" not in worker_cache:
            worker_cache["tokenizer"] = FragmentTokenizer(worker_cache["definition"])
        for batch in rebatch_by_key(batches, "run"):
            for start, end in pairwise(run_bounds(batch["run"].to_numpy())):
                yield _pack_run(
                    batch.slice(start, end - start), worker_cache["tokenizer"], packing
                )
                pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(documents.sparkSession)
    runs = _assign_ordered_runs(select_document_bytes(documents), packing.run_bytes)
    return runs.mapInArrow(pack_runs, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences, returning ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``max_tokens`` unless their length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    n_tokens = F.sum("length")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(max_tokens - n_tokens)
    padding = substring(
        lit(pad_id.to_bytes(4, "little") * max_tokens), 1, 4 * pad_length
    )
    ids = concat(
        aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x)), padding
    )
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), ids.alias("ids")
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_tokens: int
) -> list[int]:
    """Select the minimum-cost cuts from ascending ``positions``, including the first and last.

    A window from candidate ``i`` to ``j`` costs its padding plus ``penalties[j]``. The best start
    for ``j`` minimizes cumulative cost plus position among the candidates within ``max_tokens``.
    A monotonic queue tracks this sliding-window minimum, so the search runs in linear time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        window_min, _, predecessors[index] = queue[0]
        cost_plus_position = window_min + max_tokens + penalties[index]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _assign_ordered_runs(texts: DataFrame, run_bytes: int) -> DataFrame:
    """Sort texts within partitions and add a ``run`` id and a corpus position, ``place``.

    Positions are spaced to reserve one sequence id for every token a document could produce.
    """
    size = length("text") + 1
    shard_window = Window.partitionBy("shard").orderBy("doc_id")
    cumulative_size = F.sum(size).over(shard_window)
    # Rows with the same doc_id get the same position, and therefore the same run.
    byte_offset = cumulative_size - F.sum(size).over(shard_window.rangeBetween(0, 0))
    shard_start = shiftleft(col("shard").cast("long"), 46)
    return (
        texts.withColumn("shard", _compute_shard_id(texts, size, run_bytes))
        .withColumn("before", byte_offset)
        .sortWithinPartitions("shard", "doc_id")
        .select(
            "doc_id",
            "text",
            (shard_start + col("before")).alias("place"),
            (shard_start + floor(col("before") / (1.5 * run_bytes))).alias("run"),
        )
    )


def _compute_shard_id(texts: DataFrame, size: Column, shard_bytes: int) -> Column:
    """Range-partition ``doc_id`` into at most ``MAX_SHARDS`` shards of roughly equal byte size.

    Boundaries come from a deterministic, hash-based sample weighted by document size.
    """
    priority = shiftrightunsigned(xxhash64("doc_id"), 1) / float(1 << 63) / size
    sample = (
        texts.select("doc_id", priority.alias("priority"))
        .filter(col("priority") < DRAWS_PER_SHARD / shard_bytes)
        .orderBy("priority", "doc_id")
        .limit(MAX_SHARDS * DRAWS_PER_SHARD)
    )
    starts = np.unique(sample.toArrow()["doc_id"].to_numpy())[
        DRAWS_PER_SHARD::DRAWS_PER_SHARD
    ]
    boundaries = nested_literal(starts.tolist(), "array<bigint>")
    step_sizes = lit([1 << bit for bit in range(len(starts).bit_length(), -1, -1)])

    def binary_search_step(shard_id: Column, step: Column) -> Column:
        can_advance = get(boundaries, shard_id + step - 1) <= col("doc_id")
        return when(can_advance, shard_id + step).otherwise(shard_id)

    return aggregate(step_sizes, lit(0), binary_search_step)


def _pack_run(
    run: pa.RecordBatch, tokenizer: FragmentTokenizer, packing: Packing
) -> pa.RecordBatch:
    first_sequence_id = run["place"][0].as_py()
    run = run.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    copy_numbers = ranges(0, np.diff(run_bounds(run["doc_id"].to_numpy())))
    order = np.argsort(copy_numbers, kind="stable")
    run = run.take(order)
    copy_numbers = copy_numbers[order]

    tokens = tokenizer.encode(TextBuffer(run["text"]))
    ids = np.insert(tokens.ids.astype("<u4"), tokens.text_ends, packing.end_id)
    doc_bounds = np.append(0, tokens.text_ends + np.arange(1, run.num_rows + 1))
    sentence_ends = tokens.sentence_ends + tokens.text_ends.searchsorted(
        tokens.sentence_ends, "right"
    )
    cuts = np.array(
        find_optimal_cuts(
            *_find_candidate_cuts(doc_bounds, sentence_ends, packing),
            packing.max_tokens,
        )
    )

    piece_bounds = np.union1d(doc_bounds, cuts)
    doc_indices = doc_bounds.searchsorted(piece_bounds[:-1], "right") - 1
    sequence_indices = cuts.searchsorted(piece_bounds[:-1], "right") - 1
    return pa.record_batch(
        {
            "doc_id": run["doc_id"].take(doc_indices),
            "copy": copy_numbers[doc_indices],
            "start": piece_bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_bounds[:-1] - cuts[sequence_indices],
            "ids": binary_column(ids, 4 * piece_bounds),
        }
    )


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, packing: Packing
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = min(packing.mid_sentence_step, packing.max_tokens)
    cuts_per_sentence = (np.diff(boundaries) - 1) // step
    mid_sentence_cuts = boundaries[:-1].repeat(cuts_per_sentence) + step * ranges(
        1, cuts_per_sentence
    )
    penalties[mid_sentence_cuts] = packing.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()
