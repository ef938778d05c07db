"""Find pairs at edit distance 1 between two word lists, the per-task step of spelling grouping.

Words with the same letter counts map to one point in a k-d tree. Two points within range of each
other determine which letter an edit must remove and which it must insert. Letter order is then
verified by applying the edit at each position of that letter and looking up the result, so two
large anagram groups are never compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from shelfrank.llm.hashing import GOLDEN
from shelfrank.llm.kd_tree import KdTree, LetterCountEncoder
from shelfrank.llm.ragged import RaggedArray, batch_slices

_QUERIES_PER_BATCH = 512
_LETTERS_PER_BATCH = 1 << 21

IndexPairs = tuple[np.ndarray, np.ndarray]


def find_one_edit_pairs(
    sources: np.ndarray, targets: np.ndarray
) -> Iterator[IndexPairs]:
    """Yield batches of source and target row indices whose words are one edit apart.

    Both inputs are matrices of distinct words with positive letter codes. Targets are either one
    letter shorter than sources or the same length. For equal lengths, only substitutions that
    increase the letter code are considered, so each pair is found in one direction only.
    """
    edits = _EditPositions(sources, targets.shape[1])
    target_index = _SpellingIndex(targets)
    encoder = LetterCountEncoder.spanning(sources, targets)
    source_groups = _AnagramGroups(sources, encoder)
    target_groups = _AnagramGroups(targets, encoder)
    edit_index = _PositionIndex(
        source_groups.key(source_groups.group_of[edits.rows], edits.letters)
    )
    tree = KdTree.build(target_groups.vectors)
    for batch_start in range(0, len(source_groups.vectors), _QUERIES_PER_BATCH):
        queries = source_groups.vectors[batch_start : batch_start + _QUERIES_PER_BATCH]
        groups, leaves = tree.search(queries, surplus=1, deficit=int(edits.replaces))
        differences = (
            source_groups.sums[batch_start + groups]
            - target_groups.sums[tree.member[leaves]]
        )
        selection = differences[:, 0] < 0 if edits.replaces else slice(None)
        old_letters, new_letters = _solve_substituted_letters(differences[selection])
        keys = source_groups.key(batch_start + groups[selection], old_letters)
        for key_indices, positions in edit_index.matches(
            keys, _LETTERS_PER_BATCH // sources.shape[1]
        ):
            yield from target_index.verified(edits, positions, new_letters[key_indices])


class _AnagramGroups:
    """Words grouped by letter counts, with each group's sum of letter codes and sum of squares."""

    def __init__(self, words: np.ndarray, encoder: LetterCountEncoder) -> None:
        vectors = encoder.vectors(words)
        row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        _, first_indices, self.group_of = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        letters = words[first_indices].astype(np.int64)
        self.vectors = vectors[first_indices]
        self.sums = np.column_stack([letters.sum(axis=1), (letters**2).sum(axis=1)])

    def key(self, groups: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Encode each (group, letter) pair as a single integer key."""
        return np.int64(letters) * len(self.vectors) + groups


class _EditPositions:
    """All positions at which a word's letter can be substituted or deleted, per ``new_length``.

    Deleting either of two equal adjacent letters gives the same word, so only the first is listed.
    """

    def __init__(self, words: np.ndarray, new_length: int) -> None:
        self._words = words
        self.replaces = new_length == words.shape[1]
        is_editable = np.ones(words.shape, bool)
        is_editable[:, 1:] = self.replaces or words[:, 1:] != words[:, :-1]
        self.rows, self._columns = np.nonzero(is_editable)
        self.letters = words[is_editable]
        self._powers = _powers(words.shape[1])
        terms = words * self._powers
        suffix_terms = terms if self.replaces else words * np.roll(self._powers, 1)
        prefix_hashes = terms.cumsum(axis=1) - terms
        suffix_hashes = suffix_terms.sum(axis=1)[:, None] - suffix_terms.cumsum(1)
        self._hashes_without = (prefix_hashes + suffix_hashes)[is_editable]

    def hashes(self, positions: np.ndarray, new_letters: np.ndarray) -> np.ndarray:
        """Return the hashes of the edited words, in constant time per edit."""
        new_terms = new_letters.astype(np.uint64) * self._powers.take(
            self._columns.take(positions)
        )
        return self._hashes_without.take(positions) + new_terms

    def spellings(self, positions: np.ndarray, new_letters: np.ndarray) -> np.ndarray:
        """Apply the edits and return the resulting words."""
        words = self._words.take(self.rows[positions], axis=0)
        columns = self._columns[positions]
        if self.replaces:
            words[np.arange(len(words)), columns] = new_letters
            return words
        is_prefix = np.arange(words.shape[1] - 1) < columns[:, None]
        return np.where(is_prefix, words[:, :-1], words[:, 1:])


class _SpellingIndex:
    """An index of words by an order-sensitive polynomial hash of their letters."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._by_hash = _PositionIndex(words @ _powers(words.shape[1]))

    def verified(
        self, edits: _EditPositions, positions: np.ndarray, new_letters: np.ndarray
    ) -> Iterator[IndexPairs]:
        """Yield the source and target rows of edits that exactly match an indexed word."""
        for query_indices, target_rows in self._by_hash.matches(
            edits.hashes(positions, new_letters), len(positions)
        ):
            edited_words = edits.spellings(
                positions[query_indices], new_letters[query_indices]
            )
            is_match = (edited_words == self._words.take(target_rows, axis=0)).all(
                axis=1
            )
            yield edits.rows[positions[query_indices[is_match]]], target_rows[is_match]


class _PositionIndex:
    """An inverted index from each value to its positions in an array that may have duplicates."""

    def __init__(self, values: np.ndarray) -> None:
        codes, uniques = pd.factorize(values)
        self._index = pd.Index(uniques)
        self._places = RaggedArray.of_sizes(np.argsort(codes), np.bincount(codes))

    def matches(self, values: np.ndarray, batch_size: int) -> Iterator[IndexPairs]:
        """Yield batches of all (position in ``values``, indexed position) pairs of equal values."""
        codes = self._index.get_indexer(values)
        query_indices = np.flatnonzero(codes >= 0)
        codes = codes[query_indices]
        offsets = self._places.offsets
        for batch in batch_slices(offsets[codes + 1] - offsets[codes], batch_size):
            positions = self._places.take(codes[batch])
            yield query_indices[batch].repeat(positions.sizes), positions.values


def _solve_substituted_letters(differences: np.ndarray) -> IndexPairs:
    """Solve for old letter ``a`` and new letter ``b`` (0 if none) from ``a - b, a**2 - b**2``."""
    delta = differences[:, 0]
    old_letters = (differences[:, 1] // delta + delta) // 2
    return old_letters, old_letters - delta


def _powers(length: int) -> np.ndarray:
    return np.full(length, GOLDEN).cumprod()
