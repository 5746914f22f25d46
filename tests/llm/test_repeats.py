"""Tests for exact substring deduplication against a brute-force search."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightlens.llm import queries
from freightlens.llm.arrays import TextBuffer
from freightlens.llm.prefix_free import (
    PrefixFreeParse,
    ParseSettings,
    find_repeated_spans,
)
from freightlens.llm.repeats import cut_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)


def reference_removal_masks(
    texts: dict[int, bytes], length: int
) -> dict[int, bytearray]:
    seen, masks = set(), {}
    for doc_id, data in sorted(texts.items()):
        masks[doc_id] = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                masks[doc_id][start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
    return masks


def kept_bytes(data: bytes, removal_mask: bytearray) -> bytes:
    return bytes(byte for byte, is_removed in zip(data, removal_mask) if not is_removed)


def count_removed_spans(removal_mask: bytearray) -> int:
    return sum(is_removed for is_removed, _ in groupby(removal_mask))


@given(
    st.binary(min_size=200, max_size=600) | st.text("ab", min_size=200).map(str.encode)
)
def test_triggers_respect_max_gap_and_depend_only_on_their_window(data):
    parse_settings = ParseSettings(100)
    data = np.frombuffer(data, np.uint8)
    triggers = parse_settings.triggers(data)
    assert np.diff([-1, *triggers]).max() <= parse_settings.max_gap
    assert (parse_settings.triggers(data[50:]) + 50).tolist() == triggers[
        triggers >= 50
    ].tolist()


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=90).map(str.encode), min_size=1),
    st.integers(6, 14),
)
def test_suffix_arrays_find_all_repeated_spans(texts, length):
    parse_settings = ParseSettings(length)
    parse = PrefixFreeParse(TextBuffer(pa.array(texts), 2 * length), parse_settings)
    _, phrase_ids, counts = np.unique(
        parse.fingerprints, return_inverse=True, return_counts=True
    )
    actual = {doc_id: bytearray(len(text)) for doc_id, text in enumerate(texts)}
    for junctions, _ in parse.junctions(counts[phrase_ids] > 1, np.arange(len(texts))):
        for doc_id, start, end in find_repeated_spans(
            junctions, parse_settings
        ).tolist():
            actual[doc_id][start:end] = b"\1" * (end - start)
    assert actual == reference_removal_masks(dict(enumerate(texts)), length)


@pytest.mark.parametrize(("length", "hot"), [(100, 50_000), (100, 1), (20, 3)])
def test_edge_case_and_repetitive_texts_match_brute_force(spark, length, hot):
    rng = random.Random(length)
    passage = generate_text(rng, 60, "south")
    original = generate_text(rng, 400, "east")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        generate_text(rng, 20_000) * 2,
    ]
    texts += [apply_random_edits(rng, original, num_edits) for num_edits in (1, 5, 40)]
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(40)
    ]
    base_text = generate_text(rng, 50)
    texts += [
        base_text[:60],
        base_text[60:120],
        f"<{base_text[:99]}>",
        f"[{base_text[:100]}]",
        base_text[:100],
    ]
    rng.shuffle(texts)

    encoded = {doc_id: (text or "").encode() for doc_id, text in enumerate(texts)}
    actual = collect_by_doc_id(
        cut_repeats(documents(spark, texts, parts=5), length, hot)
    )
    for doc_id, removal_mask in reference_removal_masks(encoded, length).items():
        assert actual[doc_id].kept_bytes == kept_bytes(encoded[doc_id], removal_mask)
        assert len(actual[doc_id].spans) == count_removed_spans(removal_mask)


def test_report_matches_brute_force(spark, tiny_dir):
    rows = spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    texts = {row.doc_id: row.text.encode() for row in rows}
    report = collect_by_doc_id(queries.repeated_passages(spark, tiny_dir))
    for doc_id, removal_mask in reference_removal_masks(texts, 100).items():
        digest = hashlib.sha256(kept_bytes(texts[doc_id], removal_mask)).hexdigest()
        assert report[doc_id][1:] == (
            len(removal_mask),
            sum(removal_mask),
            count_removed_spans(removal_mask),
            digest,
        )


def test_remove_repeats_preserves_utf8_boundaries_and_schema(spark):
    passage = generate_text(random.Random(1), 40)
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    docs_df = documents(spark, [f"é{passage}é", f"ĩ{passage}è", passage, None, ""])
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    texts = {row.doc_id: row.text for row in cleaned_df.collect()}
    assert texts == {0: f"é{passage}é", 1: "ĩè", 3: None, 4: ""}


def test_duplicate_rows_and_null_id_rows_are_not_treated_as_repeats(spark):
    text = generate_text(random.Random(2), 80)
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id in (-5, -5, None, 9)]
    )
    actual = [
        (row.doc_id, len(row.kept_bytes)) for row in cut_repeats(docs_df).collect()
    ]
    assert sorted(actual, key=str) == [
        (-5, len(text)),
        (-5, len(text)),
        (9, 0),
        (None, len(text)),
    ]
