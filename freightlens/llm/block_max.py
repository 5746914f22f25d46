"""Exact top-k cosine search in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from freightlens.llm.arrays import ranges, run_bounds
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

# An L2-normalized sparse vector: ascending term ids and their positive weights.
Vector = tuple[np.ndarray, np.ndarray]

_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index with posting lists split into segments by blocks of ``block_size`` vectors.

    The maximum weights of the segments give an upper bound on the scores in each block. Blocks are
    searched in descending order of that bound, until no remaining block can reach the top k.
    """

    def __init__(
        self, vectors: Sequence[Vector], n_terms: int, block_size: int = 64
    ) -> None:
        self._block_size = block_size
        self._blocks = len(vectors) // block_size + 1
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector[0] for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector[1] for vector in vectors)])
        rows = np.arange(len(vectors)).repeat([len(vector[0]) for vector in vectors])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        blocks = rows[order] // block_size
        self._seats = rows[order] % block_size
        self._weights = weights[order]

        self._piece_bounds = run_bounds(terms * self._blocks + blocks)
        starts = self._piece_bounds[:-1]
        self._piece_blocks = blocks[starts]
        self._piece_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_pieces = np.searchsorted(terms[starts], np.arange(n_terms + 1))

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the ``k`` nearest vectors.

        Only vectors sharing a term with ``query`` are considered. Ties are broken by row index.
        """
        terms, weights = query
        counts = self._term_pieces[terms + 1] - self._term_pieces[terms]
        segments = ranges(self._term_pieces[terms], counts)
        query_weights = weights.repeat(counts)
        blocks = self._piece_blocks[segments]
        max_scores = np.bincount(
            blocks, query_weights * self._piece_maxima[segments], self._blocks
        )
        order = np.argsort(-max_scores, kind="stable")
        block_ranks = np.argsort(order)[blocks]

        rows = np.empty(0, np.int64)
        top_scores = np.empty(0)
        n_scanned = 0
        n_candidates = np.count_nonzero(max_scores)
        while n_scanned < n_candidates:
            batch_end = min(4 * n_scanned + 4, n_candidates)
            mask = (n_scanned <= block_ranks) & (block_ranks < batch_end)
            slots, scores = self._score(
                segments[mask], query_weights[mask], block_ranks[mask]
            )
            hits = (
                order[slots // self._block_size] * self._block_size
                + slots % self._block_size
            )
            rows, top_scores = _top_k(
                np.append(rows, hits), np.append(top_scores, scores), k
            )
            if len(rows) == k:
                n_candidates = np.count_nonzero(
                    max_scores + 10.0**-_DECIMALS >= top_scores[-1]
                )
            n_scanned = batch_end
        return rows, top_scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray, block_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the accumulator slots and cosine similarities of the vectors in ``segments``.

        A vector's slot is ``block_rank * block_size`` plus its offset within the block.
        """
        sizes = self._piece_bounds[segments + 1] - self._piece_bounds[segments]
        postings = ranges(self._piece_bounds[segments], sizes)
        slots = block_ranks.repeat(sizes) * self._block_size + self._seats[postings]
        scores = np.bincount(
            slots, query_weights.repeat(sizes) * self._weights[postings]
        )
        matched_slots = np.flatnonzero(scores)
        return matched_slots, scores[matched_slots].round(_DECIMALS)


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        mask = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[mask], scores[mask]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
