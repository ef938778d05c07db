"""Vectorized, non-cryptographic 64-bit hashes of byte spans and sliding windows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfrank.core.arrays import positions_within_groups
from shelfrank.llm.ragged import RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele et al. 2014).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of uint64 values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def span_hashes(
    buffer: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash all bytes of each span in ``buffer``, reading eight bytes at a time."""
    read = _make_chunk_reader(np.concatenate([buffer, np.zeros(8, np.uint8)]))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return scramble(
            scramble(read(positions, remaining)) + remaining.astype(np.uint64) * GOLDEN
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    offsets = 8 + 8 * positions_within_groups(counts)
    tail_hashes = hash_chunks(
        starts[long_spans].repeat(counts) + offsets,
        sizes[long_spans].repeat(counts) - offsets,
    )
    hashes[long_spans] += RaggedArray.of_sizes(tail_hashes, counts).reduce()
    return hashes


def spans_differ(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the spans that differ between ``left`` and ``right``.

    Both buffers must end with eight bytes of padding.
    """
    read_left = _make_chunk_reader(left)
    read_right = _make_chunk_reader(right)
    differs = read_left(left_starts, sizes) != read_right(right_starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    span_ids = long_spans.repeat(counts)
    offsets = 8 + 8 * positions_within_groups(counts)
    remaining = sizes[span_ids] - offsets
    tails = read_left(left_starts[span_ids] + offsets, remaining), read_right(
        right_starts[span_ids] + offsets, remaining
    )
    differs[span_ids[tails[0] != tails[1]]] = True
    return differs


def rolling_hashes(symbols: RaggedArray, width: int) -> RaggedArray:
    """Compute the Karp-Rabin hash of every window of ``width`` consecutive symbols in each row.

    A shorter row yields one hash of all its symbols, and an empty row yields none. Each hash is
    computed from the difference of two prefix sums, so its cost is independent of ``width``.
    """
    sizes = symbols.sizes
    counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = concat_ranges(symbols.starts, counts)
    ends = starts + np.minimum(sizes, width).repeat(counts)
    total = len(symbols.values)
    prefix_sums = np.zeros(total + 1, np.uint64)
    np.cumsum(
        (symbols.values + np.uint64(1)) * np.full(total, GOLDEN).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(total, _GOLDEN_INVERSE).cumprod()
    return RaggedArray.of_sizes(
        scramble((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        counts,
    )


def _make_chunk_reader(
    padded: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads a uint64 at each position, masked to the remaining bytes."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    return (
        lambda positions, remaining: chunks[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
