"""K-d trees over the letter counts of words, with range searches pruned by bounding box.

Count vectors are unary-encoded: one bit means "at least one e", the next "at least two", and so on.
A bounding box is then two bit strings, its lower and upper bounds, and the L1 distance from a
vector to the box is the sum of two popcounts: the vector's surplus letters and its missing letters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class LetterCountEncoder:
    """Unary encoder of letter counts. ``marks`` holds the sorted (letter, count) key per bit."""

    marks: np.ndarray

    @classmethod
    def spanning(cls, *word_arrays: np.ndarray) -> LetterCountEncoder:
        """Build an encoder with a bit for every (letter, count) pair in the given words."""
        return cls(
            np.unique(
                np.concatenate(
                    [np.unique(_letter_occurrence_keys(words)) for words in word_arrays]
                )
            )
        )

    def vectors(self, words: np.ndarray) -> np.ndarray:
        """Encode each row of letters as a count vector packed in uint64s, ignoring unknown keys."""
        keys = _letter_occurrence_keys(words)
        columns = np.searchsorted(self.marks, keys).clip(max=len(self.marks) - 1)
        rows, positions = np.nonzero(self.marks[columns] == keys)
        bits = np.zeros((len(words), -(-len(self.marks) // 64) * 64), bool)
        bits[rows, columns[rows, positions]] = True
        return _pack_bits(bits)


@dataclass(frozen=True)
class KdTree:
    """A k-d tree in breadth-first order; a node's children are ``lesser`` and ``lesser + 1``.

    Vectors with the split bit ``cut`` set go to the right child. ``member`` is the row index of one
    of the node's vectors, and ``low`` and ``high`` are the corners of its bounding box.
    """

    lesser: np.ndarray
    cut: np.ndarray
    member: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, leaf_size: float = 1) -> KdTree:
        """Build the tree level by level, splitting each node on its most balanced bit.

        Bounding boxes are tight. Identical vectors always share a leaf, even beyond ``leaf_size``.
        """
        bits = np.unpackbits(vectors.view(np.uint8), axis=1, bitorder="little")
        members = np.arange(len(vectors))
        sizes = np.array([len(vectors)])
        levels, n_nodes = [], 0
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            n_nodes = n_nodes + len(sizes)
            n_set = np.add.reduceat(bits[members], starts, dtype=np.int32)
            n_unset = np.int32(sizes)[:, None] - n_set
            split_bit = np.minimum(n_set, n_unset).argmax(axis=1)
            child_sizes = np.column_stack(
                [
                    side[np.arange(len(split_bit)), split_bit]
                    for side in (n_unset, n_set)
                ]
            )
            should_split = (sizes > leaf_size) & child_sizes.all(axis=1)
            left_child = np.where(
                should_split, n_nodes + 2 * np.cumsum(should_split) - 2, LEAF
            )
            bounds = _pack_bits(n_unset == 0), _pack_bits(n_set > 0)
            levels.append((left_child, split_bit, members[starts], *bounds))

            nodes = np.arange(len(sizes)).repeat(sizes)
            order = np.argsort(
                2 * nodes + bits[members, split_bit[nodes]], kind="stable"
            )
            members = members[order][should_split[nodes]]
            sizes = child_sizes[should_split].ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def as_partition(self) -> KdTree:
        """Return a copy with each box expanded to its region, so any vector falls in one leaf."""
        low = np.zeros_like(self.low)
        high = ~np.zeros_like(self.high)
        for node in np.flatnonzero(self.lesser != LEAF):
            left, (word, bit) = self.lesser[node], divmod(int(self.cut[node]), 64)
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, word] ^= 1 << bit
            low[left + 1, word] ^= 1 << bit
        return replace(self, low=low, high=high)

    def search(
        self, queries: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query and leaf indices of all pairs where the query is in range of the leaf.

        A query may have ``surplus`` more and ``deficit`` fewer letters than the leaf's box allows,
        so the L1 distance is at most their sum. All queries traverse the tree in one batch.
        """
        columns = [
            np.ascontiguousarray(array.T) for array in (queries, self.low, ~self.high)
        ]
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = []
        while len(query_ids):
            n_extra, n_missing = np.zeros((2, len(query_ids)), np.int32)
            for query, low, above_high in zip(*columns):
                bits = query.take(query_ids)
                n_extra += np.bitwise_count(bits & above_high.take(nodes))
                n_missing += np.bitwise_count(~bits & low.take(nodes))
            in_range = np.flatnonzero((n_extra <= surplus) & (n_missing <= deficit))
            left_child = self.lesser.take(nodes.take(in_range))
            leaf_hits = in_range[left_child == LEAF]
            is_internal = left_child != LEAF
            matches.append((query_ids[leaf_hits], nodes[leaf_hits]))
            query_ids = np.tile(query_ids.take(in_range[is_internal]), 2)
            nodes = np.concatenate(
                [left_child[is_internal], left_child[is_internal] + 1]
            )
        return tuple(map(np.concatenate, zip((query_ids, nodes), *matches)))


def _letter_occurrence_keys(words: np.ndarray) -> np.ndarray:
    """Pack each letter and its zero-based occurrence index within the word into an int64 key."""
    letters = np.sort(words, axis=1)
    positions = np.arange(words.shape[1])
    is_first = np.ones(letters.shape, bool)
    is_first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    return np.int64(letters) << 32 | positions - np.maximum.accumulate(
        positions * is_first, axis=1
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")
