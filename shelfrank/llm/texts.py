"""Vectorized conversion of text batches to arrays of bytes, code points, words and lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.hashing import span_hashes
from shelfrank.llm.ragged import RaggedArray, batch_slices

# Process this many bytes of text at a time so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
_ROW_BYTES = 64
_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


def in_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield batches of whole texts, about ``budget`` bytes each. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for rows in batch_slices(np.asarray(pc.binary_length(texts)) + _ROW_BYTES, budget):
        yield texts[rows]


def split_into_chunks(texts: pa.LargeStringArray) -> RaggedArray:
    """Split each text into a row of zero-copy chunks of about ``SLICE_BYTES``.

    Texts are only split just before whitespace, so words of any length stay intact.
    """
    content, split_points = utf8_bytes(texts), []
    for row in np.flatnonzero(content.sizes > SLICE_BYTES):
        start, end = content.offsets[row : row + 2]
        while match := _WHITESPACE_PATTERN.search(
            content.values.data, start + SLICE_BYTES, end
        ):
            split_points.append(start := match.start())
    chunk_offsets = np.sort(np.append(content.offsets, np.int64(split_points)))
    buffers = map(pa.py_buffer, (chunk_offsets, content.values))
    chunks = pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
    return RaggedArray(
        chunks,
        np.arange(len(texts) + 1) + np.searchsorted(split_points, content.offsets),
    )


def utf8_bytes(texts: pa.LargeStringArray) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def code_points(texts: pa.LargeStringArray) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32_bytes = utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray.of_sizes(
        np.frombuffer(utf32_bytes, "<u4"), np.asarray(pc.utf8_length(texts))
    )


def is_letter(codepoints: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters in any script."""
    codepoint_range = np.arange(codepoints.max(initial=0) + 1, dtype="<u4")
    return np.strings.isalpha(codepoint_range.view("<U1")).take(codepoints)


def is_whitespace(content: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


@dataclass(frozen=True)
class Spans:
    """Contiguous ranges within a batch's ``content``. ``starts`` has one row per text."""

    content: np.ndarray
    starts: RaggedArray
    sizes: np.ndarray

    @classmethod
    def marked(cls, texts: RaggedArray, mask: np.ndarray) -> Spans:
        """Build spans from the maximal runs of true values in ``mask``, split at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[texts.offsets] = False
        first_indices = np.flatnonzero(mask & ~is_continuation[:-1])
        last_indices = np.flatnonzero(mask & ~is_continuation[1:])
        starts = RaggedArray(
            first_indices, np.searchsorted(first_indices, texts.offsets)
        )
        return cls(texts.values, starts, last_indices - first_indices + 1)

    def hashes(self) -> RaggedArray:
        """Return the hash of each span, with one row per text."""
        itemsize = self.content.itemsize
        content = self.content.view(np.uint8)
        hashes = span_hashes(
            content, self.starts.values * itemsize, self.sizes * itemsize
        )
        return self.starts.holding(hashes)


def find_word_spans(content: RaggedArray) -> Spans:
    """Return the spans of whitespace-delimited words."""
    return Spans.marked(content, ~is_whitespace(content.values))


def line_spans_of_text(content: RaggedArray) -> Spans:
    """Return the spans of newline-delimited lines. A text with n newlines has n + 1 lines."""
    newlines = np.flatnonzero(content.values == 0x0A)
    starts = np.sort(np.concatenate([content.starts, newlines + 1]))
    ends = np.sort(np.concatenate([content.offsets[1:], newlines]))
    offsets = np.searchsorted(newlines, content.offsets) + np.arange(len(content) + 1)
    return Spans(content.values, RaggedArray(starts, offsets), ends - starts)


def word_starts_by_line(word_spans: Spans, line_spans: Spans) -> RaggedArray:
    """Return the start offsets of the words, with one row per line."""
    starts = word_spans.starts.values
    return RaggedArray(
        starts,
        np.append(np.searchsorted(starts, line_spans.starts.values), len(starts)),
    )
