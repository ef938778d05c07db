"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003).

Every k-gram of code points is hashed, and the minimum of each sliding window of ``window`` hashes
is selected, with ties going to the rightmost. The selection depends only on the window's content,
so two texts with a common substring of ``k + window - 1`` code points are guaranteed to share a
fingerprint hash within that substring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import map_texts
from shelfrank.llm.hashing import rolling_hashes
from shelfrank.llm.ragged import (
    RaggedArray,
    to_struct_array,
    concat_ranges,
    run_start_mask,
)
from shelfrank.llm.texts import code_points

FINGERPRINT_TYPE = "STRUCT<hashes ARRAY<BIGINT>, positions ARRAY<INT>>"
_MATCHES_TYPE = "ARRAY<STRUCT<position INT, other_position INT>>"
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# Each code point expands to several 64-bit values, so use small slices that fit in the CPU cache.
_SLICE_BYTES = _WINDOWS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class WinnowingSettings:
    """The k-gram length and window size for winnowing.

    Matches under ``k`` code points are ignored; those of at least ``guarantee`` are always found.
    """

    k: int = 16
    window: int = 16

    def __post_init__(self) -> None:
        if self.k < 1 or self.window < 1:
            raise ValueError("The gram length and the window must be at least 1.")

    @property
    def guarantee(self) -> int:
        """The minimum length of a common substring that is guaranteed to be detected."""
        return self.k + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected ``hashes`` in text order and their k-grams' start ``positions``.

        Positions are zero-based code point offsets. A text shorter than one window has one hash,
        and a null or empty text has none. Identical texts have identical fingerprints.
        """
        return map_texts(self._select, FINGERPRINT_TYPE, text, _SLICE_BYTES)

    def _select(self, texts: pa.Array) -> pa.Array:
        points = code_points(texts)
        is_long = (
            len(points) == 1 and len(points.values) > _WINDOWS_AT_ONCE + self.guarantee
        )
        selected, positions = (
            self._winnow_long(points.values) if is_long else self._winnow(points)
        )
        return to_struct_array(
            hashes=selected.holding(selected.values.view(np.int64)).to_arrow(),
            positions=selected.holding(positions.astype(np.int32)).to_arrow(),
        )

    def _winnow(self, points: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        kgram_hashes = rolling_hashes(points, self.k)
        min_positions = window_min_positions(kgram_hashes, self.window)
        selected = kgram_hashes.at(min_positions)
        return selected, min_positions - kgram_hashes.starts.repeat(selected.sizes)

    def _winnow_long(self, points: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Winnow one long text in chunks that overlap so every window lies fully within a chunk."""
        hashes, positions, last_position = [], [], -1
        for start in range(0, len(points) - self.guarantee + 1, _WINDOWS_AT_ONCE):
            chunk = points[start : start + _WINDOWS_AT_ONCE + self.guarantee - 1]
            selected, offsets = self._winnow(RaggedArray.of_sizes(chunk, [len(chunk)]))
            is_new = start + offsets > last_position
            last_position = start + offsets[-1]
            hashes.append(selected.values[is_new])
            positions.append(start + offsets[is_new])
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        return RaggedArray.of_sizes(hashes, [len(hashes)]), positions


def fingerprint_documents(
    docs: DataFrame, settings: WinnowingSettings = WinnowingSettings()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from the full text without a shuffle.

    All rows are returned, including duplicates, regardless of their other columns. A null or empty
    text has an empty fingerprint, and empty input gives empty output. A very long text is
    processed in chunks, using about ten times its size in memory.
    """
    return docs.withColumn("fingerprint", settings.fingerprint("text"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Pair each matching ``position`` in ``left`` with its first ``other_position`` in ``right``.

    Hashes are matched by sorting, so the cost is O(n log n) even for two very long texts. A null
    fingerprint is treated as empty.
    """
    fields = (side[name] for side in (left, right) for name in ("hashes", "positions"))
    return F.arrow_udf(_match_fingerprints, _MATCHES_TYPE)(*fields)


def window_min_positions(hashes: RaggedArray, window: int) -> np.ndarray:
    """Return the sorted positions of the sliding-window minima; a shorter row is a single window.

    Hashes are compared by their upper 32 bits. The lower 32 bits are replaced with the complement
    of the position, so a plain minimum both breaks ties to the right and encodes its position.
    """
    keys = (hashes.values | _LOW_32_BITS_MASK) - np.arange(
        len(hashes.values), dtype=np.uint64
    )
    minima, width = keys, 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    sizes = hashes.sizes
    window_minima = minima[
        concat_ranges(hashes.starts, np.maximum(sizes - window + 1, 0))
    ]
    short_row_minima = (
        hashes.holding(keys).take((sizes > 0) & (sizes < window)).reduce(np.minimum)
    )
    selected = np.concatenate(
        [window_minima[run_start_mask(window_minima)], short_row_minima]
    )
    return np.sort(~selected & _LOW_32_BITS_MASK).astype(np.int64)


def _match_fingerprints(*columns: pa.Array) -> pa.Array:
    left, left_positions, right, right_positions = map(RaggedArray.from_arrow, columns)
    # The sort is stable, so among a row's equal hashes the earliest from ``right`` comes first.
    row_ids = np.append(right.owners, left.owners)
    hashes = np.append(right.values, left.values)
    order = np.lexsort((hashes, row_ids))
    is_run_start = run_start_mask(hashes[order]) | run_start_mask(row_ids[order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    match_indices = first_indices[len(right.values) :]
    has_match = match_indices < len(right.values)
    left_matches = left_positions.where(has_match)
    right_matches = right_positions.values[match_indices[has_match]]
    return left_matches.holding(
        to_struct_array(position=left_matches.values, other_position=right_matches)
    ).to_arrow()
