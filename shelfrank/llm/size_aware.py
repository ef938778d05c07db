"""Size-aware set similarity join (Deng, Tao and Li 2018) for a Jaccard threshold.

A set of ``n`` shingles needs an overlap of at least ``ceil(threshold * n)``, so the rarest tokens
it shares with a similar set lie in a short prefix of its tokens (prefix filtering). *Small* sets,
those below a size boundary, enumerate all two-token subsets of that prefix and are joined on equal
subsets. *Large* sets have too many subsets, and scan the inverted lists of their prefix tokens
instead. Neither path misses a similar pair, and each candidate is verified by its exact overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import positions_within_groups
from shelfrank.llm.hashing import scramble
from shelfrank.llm.ragged import RaggedArray, batch_slices, concat_ranges, group_runs
from shelfrank.llm.shingles import level

SUBSET_SIZE = 2
# Sets of at least this size count as large regardless of cost, which caps the subsets per set.
MAX_SIZE_BOUNDARY = 256
_WORD_BITS = 64
_WORDS_PER_BATCH = 1 << 20


class Signatures(NamedTuple):
    """Join signatures. Two sets are candidates if they share one and either probes it (``seeks``)."""

    owners: np.ndarray
    values: np.ndarray
    seeks: np.ndarray


def required_overlap(size: Column, threshold_percent: int) -> Column:
    """Return the minimum number of shingles a set of this size shares with any similar set."""
    return F.call_function("div", size * threshold_percent + 99, F.lit(100))


def choose_size_boundary(
    sets: DataFrame, threshold_percent: int, max_list_length: int
) -> int:
    """Return the size boundary between small and large sets that minimizes estimated total cost.

    A small set costs one unit per subset. A large set costs one per prefix token, plus one per
    machine word of that token's inverted list, which is scanned ``max_list_length`` bits at a time.
    """
    prefix_length = (
        F.size("tokens") - required_overlap(F.col("size"), threshold_percent) + 1
    )

    def add_scan_cost(cost: Column, token: Column) -> Column:
        return (
            cost
            + 1
            + F.least(F.pow(2.0, level(token) + 0.5), F.lit(max_list_length))
            / _WORD_BITS
        )

    scan_cost = F.aggregate(
        F.slice("tokens", 1, prefix_length.cast("int")), F.lit(0.0), add_scan_cost
    )
    subset_cost = (prefix_length + 1) * prefix_length / 2
    eligible_sets = sets.where(F.col("size") < MAX_SIZE_BOUNDARY)
    cost_deltas = np.zeros(MAX_SIZE_BOUNDARY + 1)
    for size, delta in (
        eligible_sets.groupBy("size").agg(F.sum(subset_cost - scan_cost)).collect()
    ):
        cost_deltas[size + 1] = delta
    return int(cost_deltas.cumsum().argmin())


@dataclass(frozen=True)
class SizeAwareJoin:
    """Similarity join over sets given as their sorted shared ``tokens`` and full ``sizes``."""

    percent: int
    boundary: int

    def signatures(self, tokens: RaggedArray, sizes: np.ndarray) -> Signatures:
        """Generate subset signatures for small sets and inverted list entries for large sets.

        A small set is also added to the inverted lists if it could be similar to a large set, but
        does not probe them. Sets whose required overlap is below the subset size must also scan.
        """
        min_overlap = -(-sizes * self.percent // 100)
        prefix_lengths = tokens.sizes - min_overlap + 1
        values = tokens.values.view(np.uint64)
        rows = np.arange(len(sizes))

        needs_scan = (sizes >= self.boundary) | (min_overlap < SUBSET_SIZE)
        n_entries = prefix_lengths * (
            needs_scan | (sizes * 100 >= self.boundary * self.percent)
        )
        entries = (
            rows.repeat(n_entries),
            values[concat_ranges(tokens.starts, n_entries)],
            needs_scan.repeat(n_entries),
        )

        n_subset_tokens = np.minimum(prefix_lengths + 1, tokens.sizes) * (
            sizes < self.boundary
        )
        n_preceding = positions_within_groups(n_subset_tokens)
        first_tokens = values[
            concat_ranges(tokens.starts.repeat(n_subset_tokens), n_preceding)
        ]
        second_tokens = values[concat_ranges(tokens.starts, n_subset_tokens)].repeat(
            n_preceding
        )
        set_ids = rows.repeat(n_subset_tokens).repeat(n_preceding)
        subsets = (
            set_ids,
            scramble(first_tokens) + second_tokens,
            np.ones(len(set_ids), bool),
        )
        return Signatures(*map(np.concatenate, zip(entries, subsets)))

    def links(
        self, tokens: RaggedArray, sizes: np.ndarray, num_indexed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the similar pairs between the first ``num_indexed`` sets and the remaining sets.

        If there are no remaining sets, the indexed sets are self-joined.
        """
        candidates = self._candidates(
            self.signatures(tokens, sizes), len(sizes), num_indexed
        )
        if num_indexed == len(sizes):
            candidates = np.tril(candidates, -1)
        else:
            candidates[:num_indexed] = 0
        left, right = np.nonzero(candidates)
        overlaps = _count_overlaps(tokens, left, right)
        is_similar = 100 * overlaps >= self.percent * (
            sizes[left] + sizes[right] - overlaps
        )
        return left[is_similar], right[is_similar]

    @staticmethod
    def _candidates(
        signatures: Signatures, num_sets: int, num_indexed: int
    ) -> np.ndarray:
        """Return a ``num_sets`` by ``num_indexed`` matrix that flags candidate pairs.

        Each row is the union of the inverted lists, stored as bitsets, of that set's signatures.
        """
        _, signature_ids, counts = np.unique(
            signatures.values, return_inverse=True, return_counts=True
        )
        shared_indices = np.flatnonzero(counts[signature_ids] > 1)
        shared_indices = shared_indices[
            np.argsort(signatures.owners[shared_indices], kind="stable")
        ]
        set_ids = signatures.owners[shared_indices]
        is_probe = signatures.seeks[shared_indices]
        # Each signature has two inverted lists: the indexed sets that probe it, then all that have it.
        list_ids = 2 * (np.cumsum(counts > 1) - 1)[signature_ids[shared_indices]]
        is_indexed = set_ids < num_indexed
        inverted_index = _build_bit_matrix(
            np.concatenate([list_ids[is_indexed & is_probe], list_ids[is_indexed] + 1]),
            np.concatenate([set_ids[is_indexed & is_probe], set_ids[is_indexed]]),
            (2 * np.count_nonzero(counts > 1), num_indexed),
        )
        candidate_bits = np.zeros((num_sets, inverted_index.shape[1]), np.uint64)
        by_set = group_runs(set_ids)
        candidate_bits[set_ids[by_set.starts]] = by_set.holding(
            inverted_index[list_ids + is_probe]
        ).reduce(np.bitwise_or)
        return np.unpackbits(
            candidate_bits.view(np.uint8), axis=1, count=num_indexed, bitorder="little"
        )


def _count_overlaps(
    tokens: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens that each pair of sets has in common."""
    distinct_tokens, token_ids = np.unique(tokens.values, return_inverse=True)
    bitsets = _build_bit_matrix(
        tokens.owners, token_ids, (len(tokens), len(distinct_tokens))
    )
    overlaps = np.zeros(len(left), np.int64)
    for batch in batch_slices(np.full(len(left), bitsets.shape[1]), _WORDS_PER_BATCH):
        overlaps[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlaps


def _build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    bits = np.zeros((shape[0], shape[1] // _WORD_BITS + 1), np.uint64)
    word_indices, bit_offsets = np.divmod(columns, _WORD_BITS)
    np.bitwise_or.at(
        bits.ravel(),
        rows * bits.shape[1] + word_indices,
        1 << bit_offsets.astype(np.uint64),
    )
    return bits
