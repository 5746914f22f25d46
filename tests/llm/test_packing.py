"""Tests for sequence packing against full-text tokenization and a quadratic cut-point search."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freightlens.llm import queries, tokenizing
from freightlens.llm.arrays import TextBuffer
from freightlens.llm.packing import (
    Packing,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from freightlens.llm.tokenizing import FragmentTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *"aZs.,'!1 \n\t\ré×\xa0\x85 中🎉\0",
    "'ll",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def fragments(definition):
    return FragmentTokenizer(definition)


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_fragment_tokenizer_matches_full_text_tokenization(fragments, ids_of, texts):
    tokens = fragments.encode(TextBuffer(pa.array(texts)))
    actual = [
        text_ids.tolist() for text_ids in np.split(tokens.ids, tokens.text_ends[:-1])
    ]
    assert actual == [ids_of(text) for text in texts]


def test_fragment_cache_eviction_preserves_token_ids(definition, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_FRAGMENTS", 100)
    rng = random.Random(0)
    tokenizer = FragmentTokenizer(definition)
    for text in (generate_text(rng, 300) for _ in range(10)):
        assert tokenizer.encode(TextBuffer(pa.array([text]))).ids.tolist() == ids_of(
            text
        )


@given(st.lists(st.tuples(st.integers(1, 20), st.sampled_from([0, 3, 30])), min_size=1))
def test_optimal_cuts_have_minimum_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in segments)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        starts = [start for start in min_cost if end - start <= 20]
        min_cost[end] = (
            min(min_cost[start] + 20 - (end - start) for start in starts)
            + penalties[end]
        )

    cuts = find_optimal_cuts(positions, list(penalties.values()), 20)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 20
    assert (
        sum(20 - (b - a) + penalties[b] for a, b in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def get_sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_sequences_preserve_all_tokens_in_order_regardless_of_partitioning(
    spark, ids_of
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(200)),
    ]
    packing = Packing(max_tokens=96, run_bytes=5_000)
    pieces, repartitioned_pieces = (
        pack_documents(documents(spark, texts, num_partitions), packing=packing)
        .orderBy("sequence_id", "offset")
        .collect()
        for num_partitions in (1, 5)
    )
    assert pieces == repartitioned_pieces
    assert max(get_sequence_lengths(pieces)) <= 96
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert packed_ids == [token for text in texts for token in (*ids_of(text), 0)]


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    sentence = "one two three four."
    texts = [sentence, f"{sentence} {sentence}", " ".join([sentence] * 4)]
    pieces = pack_documents(
        documents(spark, texts), packing=Packing(max_tokens=19)
    ).collect()
    assert [piece.length for piece in pieces[:2]] == [6, 11]
    assert len(pieces) == 4 and all(piece.start % 5 == 0 for piece in pieces)


def test_packs_duplicate_rows_separately_and_drops_null_ids(spark):
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": "word"} for doc_id in (1, 1, 2, None)]
    )
    pieces = pack_documents(docs_df).orderBy("offset").collect()
    assert [(piece.doc_id, piece["copy"]) for piece in pieces] == [
        (1, 0),
        (2, 0),
        (1, 1),
    ]


@pytest.mark.parametrize(("words", "stored"), [(3, 4), (4, 1024)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, ids_of, words, stored
):
    pieces_df = pack_documents(documents(spark, [" word" * words]))
    (sequence,) = assemble_sequences(pieces_df, pad_id=7).collect()
    expected = [*ids_of(" word" * words), 0, *[7] * (stored - words - 1)]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_report_covers_every_token_once_with_little_padding(spark, small_dir, ids_of):
    texts = spark.read.parquet(f"{small_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    token_ids = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    pieces = sorted(queries.packed_pieces(spark, small_dir).collect())
    token_counts = defaultdict(int)
    for doc_id, start, length, checksum, total, *_ in pieces:
        assert (start, total) == (token_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.98 * 1024
