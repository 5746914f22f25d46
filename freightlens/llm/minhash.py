"""Word shingles, b-bit MinHash signatures (Li and Koenig, 2010) and their index keys."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from freightlens.llm.arrays import (
    GOLDEN_RATIO,
    SPACE,
    TextBuffer,
    hash_spans,
    lengths_to_offsets,
    ranges,
    splitmix64_finalize,
)
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "\t\n\v\f\r").encode(),
    (string.ascii_lowercase + " " * 5).encode(),
)


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature generation for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A signature has ``hashes`` symbols of ``bits`` bits each.
    ``radius`` is chosen so that the false negative rate for pairs exactly at the threshold is at
    most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 16 and self.shingle_words > 0
        ):
            raise ValueError(
                "Need a threshold in (0, 1], 1 to 16 bits and at least one word"
            )
        if self.hashes // self.chunks <= self.chunk_errors:
            raise ValueError(
                "The chunks are too short for this threshold; use more hashes"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, for a candidate pair."""
        n = self.hashes
        p_mismatch = (1 - self.threshold) * (1 - 2.0**-self.bits)
        pmf = [
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        ]
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))

    @property
    def chunks(self) -> int:
        """The chunk count for which ``radius`` mismatches leave a chunk with at most ``chunk_errors``."""
        return self.radius // (self.chunk_errors + 1) + 1

    def key_places(self) -> list[tuple[int, ...]]:
        """Return each index key's symbol positions: every way to omit ``chunk_errors`` from a chunk."""
        chunks = np.array_split(np.arange(self.hashes), self.chunks)
        return [
            positions
            for chunk in chunks
            for positions in combinations(
                chunk.tolist(), len(chunk) - self.chunk_errors
            )
        ]

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's index keys. Any two signatures within ``radius`` share a key."""
        position_tags = np.arange(1, self.hashes + 1, dtype=np.uint64)[
            :, None
        ] << np.uint64(16)
        symbols = splitmix64_finalize(
            np.ascontiguousarray(signatures.T) | position_tags
        )
        return np.column_stack(
            [symbols[list(positions)].sum(axis=0) for positions in self.key_places()]
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a signature for the shingle set at each offset in ``starts``. Sets must be non-empty."""
        multipliers = (
            splitmix64_finalize(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.column_stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )
        return (
            splitmix64_finalize(min_hashes.astype(np.uint64))
            >> np.uint64(64 - self.bits)
        ).astype("<u2")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their counts.

        A text shorter than ``shingle_words`` produces a single shingle of all its words.
        """
        word_hashes, word_counts = _hash_words(TextBuffer(texts))
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.shingle_words + 1, 1), 0
        )
        # Zero-pad each text so that short texts still fill one shingle.
        starts = lengths_to_offsets(word_counts + self.shingle_words)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[ranges(starts[:-1], word_counts)] = word_hashes
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO
                + padded[offset : offset + len(rolling_hashes)]
            )
        shingles = splitmix64_finalize(
            rolling_hashes[ranges(starts[:-1], shingle_counts)]
        )

        bounds = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[bounds] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        return shingles[unique_indices], np.diff(
            np.searchsorted(unique_indices, bounds)
        )


def _hash_words(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and per-text word counts."""
    data = np.frombuffer(texts.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = data != SPACE
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds - 1] = True
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    return hash_spans(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, texts.bounds)
    )
