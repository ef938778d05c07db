"""Batch tokenization and word-shape features for sequence tagging.

A token is a run of letters and digits, or any other single visible character. Its shape encodes its
character classes, its approximate length and the whitespace before it: ``Meier`` and ``Novak``
share a shape, as do ``555`` and ``017`` after a bracket.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.hashing import GOLDEN, scramble, span_hashes
from shelfrank.llm.ragged import RaggedArray, run_start_mask
from shelfrank.llm.texts import code_points, in_slices, split_into_chunks

# Character class bit flags; whitespace is 0.
_SMALL, _CAPITAL, _DIGIT, _MARK = 1, 2, 4, 8
# Length bucket boundaries for alphabetic tokens and for mixed alphanumeric tokens.
_WORD_LENGTH_BOUNDS = (2, 3)
_CODE_LENGTH_BOUNDS = (3, 5, 8, 12, 20)
_MAX_NUMBER_LENGTH = 20

# Each template is (word offsets, shape offsets), relative to the token and hashed into one feature.
_FEATURE_TEMPLATES = (
    ((), ()),
    *(((), (offset,)) for offset in (-2, -1, 0, 1, 2)),
    *(((), shapes) for shapes in ((-1, 0), (0, 1), (-2, -1, 0), (-1, 0, 1), (0, 1, 2))),
    *(((), shapes) for shapes in ((-4, -3, -2, -1, 0), (0, 1, 2, 3, 4))),
    *(((offset,), (0,)) for offset in (-3, -2, -1, 0, 1, 2)),
    *((words, ()) for words in ((-3, -1), (-2, 0), (-1, 1), (0, 2), (1, 3))),
)
_CONTEXT_RADIUS = 4
_TOKENS_AT_ONCE = 8192


class Tokenizer:
    """Splits texts into :class:`Tokens`. The character class lookup table is built lazily."""

    def __reduce__(self) -> tuple:
        return Tokenizer, ()

    def __call__(self, texts: pa.LargeStringArray) -> Tokens:
        """Tokenize ``texts``, keeping the code points of only one slice in memory at a time."""
        blocks = [np.zeros((4, 0), np.int64)]
        slice_offset = 0
        for points in map(code_points, in_slices(split_into_chunks(texts).values)):
            token_offsets, *attributes = _tokenize_code_points(
                points, self._kinds.take(points.values)
            )
            blocks.append(np.stack([token_offsets + slice_offset, *attributes]))
            slice_offset += len(points.values)
        token_offsets, *attributes = np.hstack(blocks)
        blocks.clear()
        text_offsets = np.cumulative_sum(
            np.asarray(pc.utf8_length(texts)), include_initial=True
        )
        starts = RaggedArray(
            token_offsets, np.searchsorted(token_offsets, text_offsets)
        )
        token_offsets -= text_offsets[:-1].repeat(starts.sizes)
        return Tokens(starts, *attributes)

    @cached_property
    def _kinds(self) -> np.ndarray:
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        predicates = (
            np.strings.isspace,
            np.strings.isdigit,
            np.strings.isupper,
            np.strings.isalpha,
        )
        masks = [predicate(characters) for predicate in predicates]
        return np.select(masks, (0, _DIGIT, _CAPITAL, _SMALL), _MARK).astype(np.uint8)


class Tokens:
    """The tokens of a batch of texts.

    ``starts`` has one row of offsets per text, relative to that text. Both ``starts`` and ``sizes``
    are measured in code points.
    """

    def __init__(
        self,
        starts: RaggedArray,
        sizes: np.ndarray,
        words: np.ndarray,
        shapes: np.ndarray,
    ) -> None:
        self.starts, self.sizes = starts, sizes
        self._traits = words.view(np.uint64), shapes.view(np.uint64)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one row of feature hashes per token, in one or more blocks of bounded size."""
        for start in range(0, max(len(self.sizes), 1), _TOKENS_AT_ONCE):
            count = min(len(self.sizes) - start, _TOKENS_AT_ONCE)
            windows = self._around(start, count)
            hashes = np.empty((len(_FEATURE_TEMPLATES), count), np.uint64)
            for template_id, (feature, template) in enumerate(
                zip(hashes, _FEATURE_TEMPLATES)
            ):
                feature[:] = template_id
                for window, offsets in zip(windows, template):
                    for offset in offsets:
                        feature *= GOLDEN
                        feature += window[_CONTEXT_RADIUS + offset]
            yield hashes.T

    def _around(self, start: int, count: int) -> list[np.ndarray]:
        """Return the word and shape context windows of these tokens, indexed by (offset, token)."""
        token_indices = np.arange(
            max(start - _CONTEXT_RADIUS, 0),
            min(start + count + _CONTEXT_RADIUS, len(self.sizes)),
        )
        text_indices = np.searchsorted(self.starts.offsets, token_indices, "right")
        # Zero-pad around each text so that no feature crosses a text boundary.
        positions = np.cumsum(1 + _CONTEXT_RADIUS * run_start_mask(text_indices))
        padded = np.zeros(
            (2, positions.max(initial=0) + _CONTEXT_RADIUS + 1), np.uint64
        )
        for row, attribute in zip(padded, self._traits):
            row[positions] = attribute[token_indices]
        window_indices = (
            positions[min(start, _CONTEXT_RADIUS) :][:count]
            + np.arange(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)[:, None]
        )
        return [row.take(window_indices) for row in padded]


def _tokenize_code_points(
    points: RaggedArray, char_classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's offset into the flattened ``points``, length, word hash and shape hash."""
    in_word = (char_classes > 0) & (char_classes < _MARK)
    is_continuation = np.zeros(len(char_classes) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[points.offsets] = False
    starts = np.flatnonzero((char_classes > 0) & ~is_continuation[:-1])
    sizes = np.flatnonzero((char_classes > 0) & ~is_continuation[1:]) - starts + 1

    is_line_start = np.append(True, points.values == ord("\n"))
    is_line_start[points.offsets] = True
    head = char_classes[starts]
    tail = np.bitwise_or.reduceat(char_classes * is_continuation[:-1], starts)
    spacing = np.where(is_line_start[starts], 2, char_classes[starts - 1] == 0)
    shapes = np.int64(points.values[starts]) * (head == _MARK)
    for component in (head, tail, _length_classes(head | tail, sizes), spacing):
        shapes = shapes << 8 | component
    words = span_hashes(points.values.astype(np.uint8) | 0x20, starts, sizes)
    return (
        starts,
        sizes,
        words.view(np.int64),
        scramble(shapes.view(np.uint64)).view(np.int64),
    )


def _length_classes(char_classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bucket token lengths: exact for numbers, coarse for alphanumeric codes, coarsest for words."""
    lengths = np.arange(_MAX_NUMBER_LENGTH + 1)
    buckets = np.tile(np.digitize(lengths, _WORD_LENGTH_BOUNDS), (_MARK + 1, 1))
    buckets[_DIGIT], buckets[_DIGIT + 1 : _MARK] = lengths, np.digitize(
        lengths, _CODE_LENGTH_BOUNDS
    )
    return buckets[char_classes, np.minimum(sizes, _MAX_NUMBER_LENGTH)]
