"""Prefix-free parsing (Boucher et al., 2019) and suffix ordering within a single partition.

A *trigger* is a text window whose minimum rolling hash is at its first or last position. This
depends only on the window's content, so identical text is always split the same way, and triggers
are at most ``max_gap`` bytes apart. A *phrase* spans from one trigger to the end of the next. Since
phrases have no interior triggers, no phrase suffix is a prefix of another. A corpus suffix can
therefore be sorted by two ranks: that of its leading phrase suffix and that of the remaining parse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from freightlens.llm.arrays import TextBuffer, hash_spans, ranges, run_bounds
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

HASH_BYTES = 4
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
_HASH_BASE = np.uint32(0x9E3779B1)
_NAME_BYTES = 8
_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class ParseSettings:
    """Trigger sizes that guarantee every ``length``-byte string contains a complete phrase."""

    length: int

    def __post_init__(self) -> None:
        if self.max_gap < 1:
            raise ValueError(f"Repeats must be at least {HASH_BYTES + 2} bytes long")

    @property
    def max_gap(self) -> int:
        return min((self.length + 1 - HASH_BYTES) // 3, 255)

    @property
    def trigger_bytes(self) -> int:
        return self.max_gap + HASH_BYTES

    @property
    def junction(self) -> np.dtype:
        """Dtype for the suffixes starting ``near`` to ``far - 1`` bytes before a trigger.

        ``offset`` is the trigger's position. ``context`` holds the phrase before the trigger and
        the parse after it, zeroed outside the first ``length`` bytes of those suffixes. The parse's
        first phrase, which every suffix contains in full, is replaced by its fingerprint; the rest
        is stored as raw bytes.
        """
        position_fields = [
            ("doc_id", "<i8"),
            ("offset", "<i4"),
            ("near", "u1"),
            ("far", "u1"),
        ]
        return np.dtype(
            [*position_fields, ("context", "u1", (self.max_gap + self.length,))]
        )

    def triggers(self, data: np.ndarray) -> np.ndarray:
        n_hashes = len(data) - HASH_BYTES + 1
        hashes = np.zeros(n_hashes, np.uint32)
        for shift in range(HASH_BYTES):
            hashes += data[shift : shift + n_hashes]
            hashes *= _HASH_BASE
        window_min, window_size = hashes, 1
        while window_size <= self.max_gap:
            step = min(window_size, self.max_gap + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        is_trigger = (window_min == hashes[: -self.max_gap]) | (
            window_min == hashes[self.max_gap :]
        )
        return np.flatnonzero(is_trigger)


class PrefixFreeParse:
    """The phrases of ``texts`` in text order, excluding any that cross a document boundary."""

    def __init__(self, texts: TextBuffer, settings: ParseSettings) -> None:
        self._texts, self._parsing = texts, settings
        triggers = settings.triggers(texts.data)
        triggers = triggers[slice(*np.searchsorted(triggers, texts.bounds[[0, -1]]))]
        starts = triggers[:-1]
        ends = triggers[1:] + settings.trigger_bytes
        doc_indices = texts.owners(starts)
        is_complete = ends <= texts.bounds[doc_indices + 1]
        self.starts = starts[is_complete]
        self.ends = ends[is_complete]
        self.owners = doc_indices[is_complete]
        self.fingerprints = hash_spans(texts.data, self.starts, self.ends - self.starts)

    def junctions(
        self, is_repeated: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of candidate junctions and the fingerprints of their first complete phrases.

        Candidates cover the suffixes that may start with a repeated substring. A substring
        containing a phrase not flagged in ``is_repeated`` must be unique and is skipped.
        """
        length = self._parsing.length
        max_gap = self._parsing.max_gap
        bounds = self._texts.bounds
        max_ends = np.where(is_repeated, bounds[self.owners + 1], self.ends - 1)
        max_ends = np.minimum.accumulate(max_ends[::-1])[::-1]
        min_starts = np.maximum(np.append(0, self.starts + 1)[:-1], bounds[self.owners])
        near = np.maximum(self.starts + length - max_ends, 0)
        far = self.starts - min_starts + 1
        candidates = np.flatnonzero(is_repeated & (near < far))

        contexts = sliding_window_view(self._texts.data, max_gap + length)
        offsets = np.arange(-max_gap, length)
        depths = np.arange(max_gap + 1)[:, None]
        outside_phrase = (offsets < 0) | (
            offsets >= np.arange(3 * max_gap + HASH_BYTES)[:, None]
        )
        for chunk_start in range(0, len(candidates), _CHUNK_SIZE):
            indices = candidates[chunk_start : chunk_start + _CHUNK_SIZE]
            starts = self.starts[indices]
            doc_indices = self.owners[indices]
            records = np.empty(len(indices), self._parsing.junction)
            records["doc_id"], records["offset"] = (
                doc_ids[doc_indices],
                starts - bounds[doc_indices],
            )
            records["near"], records["far"] = near[indices], far[indices]
            context_mask = (offsets > -depths)[far[indices]] & (
                offsets < length - depths
            )[near[indices]]
            context = contexts[starts - max_gap] * context_mask
            if self._parsing.trigger_bytes >= _NAME_BYTES:
                context *= outside_phrase[self.ends[indices] - starts]
                context[:, max_gap : max_gap + _NAME_BYTES] = self.fingerprints[
                    indices, None
                ].view(np.uint8)
            records["context"] = context
            yield records, self.fingerprints[indices]


class _SortedStrings:
    """Sort order and longest common prefix (LCP) array for fixed-length byte strings."""

    def __init__(self, strings: np.ndarray) -> None:
        strings = np.ascontiguousarray(strings)
        self._order = np.argsort(
            strings.view(f"V{strings.shape[1]}").ravel(), kind="stable"
        )
        strings = strings[self._order]
        mismatches = strings[1:] != strings[:-1]
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )

    def ranks(self, prefix_length: int) -> np.ndarray:
        """Return the dense rank of each string by its first ``prefix_length`` bytes."""
        ranks = np.zeros(len(self._order), np.int64)
        ranks[self._order[1:]] = np.cumsum(self._common < prefix_length)
        return ranks


def find_repeated_spans(junctions: np.ndarray, settings: ParseSettings) -> np.ndarray:
    """Return the spans covered by ``length``-byte substrings that also occur earlier in the corpus.

    The dictionary's suffix array is stored compactly: sorting the reversed phrases makes those
    with a common suffix adjacent. Combining its ranks with those of the parse's suffix array gives
    a sort key that groups equal corpus suffixes.
    """
    max_gap = settings.max_gap
    dictionary = _SortedStrings(junctions["context"][:, max_gap - 1 :: -1])
    parse = _SortedStrings(junctions["context"][:, max_gap:])
    positions = _corpus_positions(junctions)
    near = junctions["near"].copy()
    far = junctions["far"].copy()
    repeat_near = np.full(len(junctions), max_gap)
    repeat_far = np.zeros(len(junctions), np.int64)
    for depth in range(max_gap):
        candidates = np.flatnonzero((near <= depth) & (depth < far))
        ranks = dictionary.ranks(depth) * len(junctions) + parse.ranks(
            settings.length - depth
        )
        duplicates = candidates[
            _has_earlier_occurrence(ranks[candidates], positions[candidates])
        ]
        repeat_near[duplicates], repeat_far[duplicates] = (
            np.minimum(repeat_near[duplicates], depth),
            depth + 1,
        )
    return _build_spans(junctions, repeat_near, repeat_far, settings)[
        repeat_near < repeat_far
    ]


def mark_duplicate_junctions(
    junctions: np.ndarray, settings: ParseSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of junctions that exactly duplicate an earlier one, and the spans they cover."""
    keys = np.column_stack(
        [junctions["context"][:, ::-1], junctions["near"], junctions["far"]]
    )
    ranks = _SortedStrings(keys).ranks(keys.shape[1])
    is_duplicate = _has_earlier_occurrence(ranks, _corpus_positions(junctions))
    return (
        is_duplicate,
        _build_spans(junctions, junctions["near"], junctions["far"], settings)[
            is_duplicate
        ],
    )


def explode_suffixes(
    junctions: np.ndarray, settings: ParseSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return one junction per suffix and a hash of each suffix's first ``length`` bytes."""
    near = junctions["near"].astype(np.int64)
    counts = junctions["far"] - near
    exploded = junctions.repeat(counts)
    depths = ranges(near, counts)
    exploded["near"], exploded["far"] = depths, depths + 1
    starts = (
        np.arange(len(exploded)) * exploded["context"].shape[1]
        + settings.max_gap
        - depths
    )
    data = np.pad(exploded["context"].ravel(), (0, 8))
    return exploded, hash_spans(data, starts, np.full(len(exploded), settings.length))


def _corpus_positions(junctions: np.ndarray) -> np.ndarray:
    """Return integer sort keys that order junctions by document, then by offset."""
    _, doc_ranks = np.unique(junctions["doc_id"], return_inverse=True)
    return doc_ranks << 32 | junctions["offset"]


def _has_earlier_occurrence(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of items whose rank also occurs at an earlier position."""
    order = np.argsort(ranks)
    bounds = run_bounds(ranks[order])
    first_positions = np.empty_like(positions)
    first_positions[order] = np.minimum.reduceat(positions[order], bounds[:-1]).repeat(
        np.diff(bounds)
    )
    return positions > first_positions


def _build_spans(
    junctions: np.ndarray, near: np.ndarray, far: np.ndarray, settings: ParseSettings
) -> np.ndarray:
    spans = np.empty(len(junctions), SPAN_DTYPE)
    spans["doc_id"] = junctions["doc_id"]
    spans["start"] = junctions["offset"] - far + 1
    spans["end"] = junctions["offset"] - near + settings.length
    return spans
