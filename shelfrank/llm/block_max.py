"""Exact top-k dot product search over sparse non-negative vectors, using a block-max index.

Most postings belong to a few frequent terms. These long posting lists are split into blocks of
vectors and store their maximum weight per block (Ding and Suel 2011). A search first traverses only
the short lists, which gives a lower bound on each vector's score and a top-k threshold for the
query. The block maxima bound the contribution of the long lists, so a block is evaluated only if
one of its vectors could reach the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfrank.core.arrays import positions_within_groups
from shelfrank.llm.ragged import RaggedArray, batch_slices, concat_ranges

NO_NEIGHBOUR = -1
BLOCK_SIZE = 64
# Posting lists above this fraction of the vectors are blocked, longest first, up to the weight cap.
LONG_POSTING_LIST_FRACTION = 0.02
MAX_BLOCKED_WEIGHTS = 1 << 21
# Compare scores to this many decimals so that floating-point error does not break ties.
_DECIMALS = 13
_INITIAL_ROUND_SIZE = 4
_CELLS_PER_BATCH = 1 << 21


class SparseVectors(NamedTuple):
    """A batch of sparse vectors, stored as distinct term ids and their weights."""

    terms: RaggedArray
    weights: np.ndarray

    def take(self, rows: np.ndarray | slice) -> SparseVectors:
        """Select the vectors at ``rows``, in that order."""
        weights = self.terms.holding(self.weights).take(rows)
        return SparseVectors(self.terms.take(rows), weights.values)

    def as_matrix(self, columns: np.ndarray, width: int) -> np.ndarray:
        """Convert to a dense matrix. ``columns`` maps term ids to columns; -1 drops the term."""
        matrix = np.zeros((len(self.terms), width + 1))
        matrix[self.terms.owners, columns[self.terms.values]] = self.weights
        return matrix[:, :-1]


class Neighbours(NamedTuple):
    """The top-k vectors and scores per query, best first. Unused entries have score 0."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_opened: np.ndarray


@dataclass(frozen=True)
class BlockMaxIndex:
    """A block-max inverted index. Blocks consist of slots, and ``rows`` maps slots to vectors.

    ``short_lists`` holds the slots and weights of each term with a short posting list. For the
    other terms, ``long_numbers`` gives an index into ``blocks``, which stores weights by block,
    long list and slot. ``maxima`` holds the maximum weight per block and long list, and ``norms``
    the maximum L2 norm of each block's vectors, restricted to the long lists.
    """

    rows: np.ndarray
    short_lists: SparseVectors
    long_numbers: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    norms: np.ndarray

    @classmethod
    def build(cls, vectors: SparseVectors, n_terms: int) -> BlockMaxIndex:
        """Build the index, grouping vectors with similar frequent terms for tighter bounds."""
        n_vectors = len(vectors.terms)
        terms = vectors.terms.values
        n_blocks = n_vectors // BLOCK_SIZE + 1
        sizes = np.bincount(terms, minlength=n_terms)
        long_terms = np.argsort(-sizes, kind="stable")[
            : MAX_BLOCKED_WEIGHTS // max(n_vectors, 1)
        ]
        long_terms = long_terms[
            sizes[long_terms] > max(LONG_POSTING_LIST_FRACTION * n_vectors, 1)
        ]
        long_list_ids = np.full(n_terms, -1, np.int32)
        long_list_ids[long_terms] = np.arange(len(long_terms))

        dense = np.zeros((n_blocks * BLOCK_SIZE, len(long_terms)))
        dense[:n_vectors] = vectors.as_matrix(long_list_ids, len(long_terms))
        norms = np.linalg.norm(dense, axis=1)
        rows = np.lexsort((norms, (dense.cumsum(axis=1) == 0).sum(axis=1)))
        blocks = np.ascontiguousarray(
            dense[rows].reshape(n_blocks, BLOCK_SIZE, len(long_terms)).mT
        )

        short_idx = np.flatnonzero(long_list_ids[terms] < 0)
        short_idx = short_idx[np.argsort(terms[short_idx], kind="stable")]
        slots = np.argsort(rows).astype(np.int32)[vectors.terms.owners[short_idx]]
        sizes[long_terms] = 0
        short_lists = SparseVectors(
            RaggedArray.of_sizes(slots, sizes), vectors.weights[short_idx]
        )
        block_bounds = blocks.max(axis=2), norms[rows].reshape(n_blocks, -1).max(axis=1)
        return cls(rows, short_lists, long_list_ids, blocks, *block_bounds)

    def search(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return the exact top ``k`` positive scores per query, breaking ties by lowest row."""
        count = len(queries.terms)
        offsets = self.short_lists.terms.offsets
        result = Neighbours(
            np.full((count, k), NO_NEIGHBOUR), np.zeros((count, k)), np.zeros(count)
        )
        list_sizes = offsets[queries.terms.values + 1] - offsets[queries.terms.values]
        overhead = len(self.rows) + self.blocks.shape[1]
        for batch in batch_slices(
            queries.terms.holding(list_sizes).reduce() + overhead, _CELLS_PER_BATCH
        ):
            scores, result.blocks_opened[batch] = self._scores(queries.take(batch), k)
            thresholds = np.maximum(_top_k_thresholds(scores, k), 10.0**-_DECIMALS)
            query_idx, slots = np.divmod(
                np.flatnonzero(scores >= thresholds), len(self.rows)
            )
            rows = self.rows[slots]
            values = scores[query_idx, slots].round(_DECIMALS)
            ranks = positions_within_groups(np.bincount(query_idx))
            top_k = np.lexsort((rows, -values, query_idx))[ranks < k]
            result_idx = batch.start + query_idx[top_k], ranks[ranks < k]
            result.rows[result_idx], result.scores[result_idx] = (
                rows[top_k],
                values[top_k],
            )
        return result

    def _scores(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return scores by slot, exact for top-k candidates, and the number of blocks evaluated.

        Each query first evaluates the few blocks with the highest upper bounds, which raises its
        threshold for pruning the rest.
        """
        scores = self._walk_short_lists(queries)
        block_scores = scores.reshape(len(scores), -1, BLOCK_SIZE)
        dense = queries.as_matrix(self.long_numbers, self.blocks.shape[1])
        norm_bounds = np.linalg.norm(dense, axis=1, keepdims=True) * self.norms
        long_list_bounds = np.minimum(dense @ self.maxima.T, norm_bounds)
        bounds = block_scores.max(axis=2) + long_list_bounds
        is_top_block = bounds >= _top_k_thresholds(bounds, _INITIAL_ROUND_SIZE)
        n_evaluated = 0
        for in_round in (is_top_block, ~is_top_block):
            needs_eval = (
                in_round
                & (long_list_bounds > 0)
                & (bounds >= _top_k_thresholds(scores, k))
            )
            for block in np.flatnonzero(needs_eval.any(axis=0)):
                query_idx = np.flatnonzero(needs_eval[:, block])
                block_scores[query_idx, block] += dense[query_idx] @ self.blocks[block]
            n_evaluated += needs_eval.sum(axis=1)
        return scores, n_evaluated

    def _walk_short_lists(self, queries: SparseVectors) -> np.ndarray:
        (slots, weights), shape = self.short_lists, (len(queries.terms), len(self.rows))
        starts = slots.offsets[queries.terms.values]
        sizes = slots.offsets[queries.terms.values + 1] - starts
        postings = concat_ranges(starts, sizes)
        flat_idx = (queries.terms.owners * shape[1]).repeat(sizes) + slots.values[
            postings
        ]
        products = queries.weights.repeat(sizes) * weights[postings]
        return (
            np.bincount(flat_idx, products, np.prod(shape))
            .astype(float, copy=False)
            .reshape(shape)
        )


def _top_k_thresholds(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th largest value minus a small tolerance, as a column vector."""
    kth = max(values.shape[1] - k, 0)
    return np.partition(values, kth, axis=1)[:, [kth]] - 10.0**-_DECIMALS
