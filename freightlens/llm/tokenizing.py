"""Batch tokenization with a fragment cache, calling the tokenizer only on cache misses."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from freightlens.llm.arrays import SPACE, TextBuffer, binary_column, lengths_to_offsets
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

MAX_KNOWN_FRAGMENTS = 750_000
_FRAGMENTS_PER_CALL = 500
_LINE_FEED = 0x0A
_PLAIN_WORD_PATTERN = "^ ?[A-Za-z]*$"
_SPACE_IN_VOCABULARY = "Ġ"


class Tokens(NamedTuple):
    """Concatenated token ids of several texts, with the end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class FragmentTokenizer:
    """A byte-level BPE tokenizer that caches token ids per text fragment.

    Texts are split only where the pre-tokenizer regex would split them in any context, so the ids
    match those from tokenizing the whole text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: TextBuffer) -> Tokens:
        bounds = _fragment_bounds(texts)
        fragments = binary_column(texts.data, bounds).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        token_offsets = ids.offsets.to_numpy().astype(np.int64)
        prev_byte = texts.data[bounds - 1]
        next_byte = texts.data[bounds]
        is_sentence_end = (prev_byte == _LINE_FEED) | (
            np.isin(prev_byte, list(b".!?")) & (next_byte == SPACE)
        )
        text_ends = token_offsets[np.searchsorted(bounds, texts.bounds[1:])]
        return Tokens(ids.values.to_numpy(), text_ends, token_offsets[is_sentence_end])

    def _forget_least_used(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[
            : MAX_KNOWN_FRAGMENTS * 2 // 3
        ]
        self._known, self._known_ids = self._known.take(
            most_used
        ), self._known_ids.take(most_used)
        # Decay the usage counts so that newer fragments can evict older ones.
        self._uses = self._uses[most_used] // 2

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if len(self._known) > MAX_KNOWN_FRAGMENTS:
            self._forget_least_used()
        # Arrow builds a hash table from the second argument, so pass the much larger cache first.
        fragment_indices = pc.index_in(self._known, fragments)
        hits = np.flatnonzero(fragment_indices.is_valid())
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices.drop_null().to_numpy()] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            fragments.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        other_fragments = fragments.take(misses[~is_plain]).to_numpy(False)
        words = [fragment.decode(errors="replace") for fragment in other_fragments]
        batch_starts = range(0, len(words), _FRAGMENTS_PER_CALL)
        new_ids = [self._tokenize_plain(fragments.take(misses[is_plain]))]
        new_ids += [
            self._tokenize(words[start : start + _FRAGMENTS_PER_CALL])
            for start in batch_starts
        ]

        misses = np.append(misses[is_plain], misses[~is_plain])
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, fragments.take(misses)])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._known_ids.take(cache_indices)

    def _tokenize_plain(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges directly, since the pre-tokenizer never splits a plain word."""
        byte_level_words = pc.replace_substring(
            words.cast(pa.string()), " ", _SPACE_IN_VOCABULARY
        )
        bpe_tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for word in byte_level_words.to_numpy(False):
            ids += [token.id for token in bpe_tokenize(word)]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )

    def _tokenize(self, words: list[str]) -> pa.Array:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.uint32)
        # encode_batch_fast omits the token-to-word mapping, so derive it from token byte lengths.
        word_bounds = lengths_to_offsets([len(word.encode()) for word in words])
        offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_bounds)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def require_byte_level(definition: str) -> None:
    """Raise ``ValueError`` unless splitting texts into fragments preserves this tokenizer's ids."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model = config["model"]
    added_texts = TextBuffer(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            re.fullmatch(_PLAIN_WORD_PATTERN, token["content"])
            for token in added_tokens
        )
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        or len(_fragment_bounds(added_texts)) > len(added_texts.bounds)
    ):
        raise ValueError("Packing needs a plain byte-level BPE tokenizer")


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. One vocabulary character is one byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _fragment_bounds(texts: TextBuffer) -> np.ndarray:
    """Return byte offsets no token crosses: after words, before punctuation and after line ends."""
    data = texts.data
    is_visible_ascii = (data > SPACE) & (data < 0x7F)
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    # Two-byte UTF-8 characters with a lead byte from 0xC3 to 0xDF are never whitespace.
    is_non_whitespace = is_visible_ascii | np.roll(
        (data - np.uint8(0xC3)) <= 0xDF - 0xC3, 1
    )
    is_line_end = np.roll(is_non_whitespace, 1) & (data == _LINE_FEED)

    is_boundary = is_line_end | (np.roll(is_non_whitespace, 1) & (data == SPACE))
    is_boundary |= np.roll(is_letter, 1) & ((data == ord(".")) | (data == ord(",")))
    is_boundary |= np.roll(is_line_end, 1) & is_visible_ascii
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
