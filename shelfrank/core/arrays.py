"""Conversions between Arrow and NumPy, and tree aggregation of per-task partial results."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PARTIAL_SCHEMA = "partial BINARY"
FAN_IN = 64
# Partial results whose total size exceeds this are summed on the executors before being collected.
MAX_COLLECTED_BYTES = 1 << 19


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to the rows of a float64 matrix."""
    return flat(vectors).astype(np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Encode matrix rows as a binary column, one byte per value. Values must be below 256."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix, np.uint8))]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Decode a non-empty column produced by :func:`to_binary_array` back into a matrix."""
    shape = (len(values), len(values[0].as_py()))
    data_buffer = pa.concat_arrays([values]).buffers()[-1]
    return np.frombuffer(data_buffer, np.uint8, math.prod(shape)).reshape(shape)


def to_blobs(rows: np.ndarray, group_sizes: np.ndarray) -> pa.Array:
    """Split ``rows`` into contiguous groups and serialize each group as one binary value."""
    offsets = np.append(0, np.cumsum(group_sizes, dtype=np.int64)) * rows[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(group_sizes), buffers).cast(
        pa.binary()
    )


def from_blobs(values: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Deserialize a binary column into a single 1-D array of ``dtype``."""
    if isinstance(values, pa.ChunkedArray):
        return np.concatenate(
            [np.empty(0, dtype), *(from_blobs(c, dtype) for c in values.chunks)]
        )
    if not len(values):
        return np.empty(0, dtype)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer((data_buffer or b"")[offsets[0] : offsets[-1]], dtype)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its group, for contiguous groups of ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def argsort_within_groups(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys`` within contiguous groups of ``sizes``.

    Groups of similar size are padded and sorted together as the rows of one matrix.
    """
    starts = np.cumsum(sizes) - sizes
    size_classes = np.frexp(sizes)[1]
    order = np.empty(len(keys), np.int64)
    for class_mask in size_classes == np.unique(size_classes)[:, None]:
        offsets = starts[class_mask, None]
        columns = np.arange(sizes[class_mask].max())
        indices = offsets + columns
        is_valid = columns < sizes[class_mask, None]
        padded = np.where(is_valid, keys.take(indices, mode="clip"), np.nan)
        order[indices[is_valid]] = (offsets + np.argsort(padded, kind="stable"))[
            is_valid
        ]
    return order


def to_partial_batch(values: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's partial result as a single-row float64 blob for :func:`sum_partials`."""
    return pa.record_batch({"partial": [values.astype(np.float64).tobytes()]})


def sum_partials(partials_df: DataFrame, num_partials: int, length: int) -> np.ndarray:
    """Sum roughly ``num_partials`` arrays by tree aggregation, about ``FAN_IN`` per task."""
    while num_partials > FAN_IN or (
        num_partials > 1 and num_partials * length * 8 > MAX_COLLECTED_BYTES
    ):
        num_partials = math.ceil(num_partials / FAN_IN)
        partials_df = partials_df.repartition(num_partials).mapInArrow(
            _add_partials, PARTIAL_SCHEMA
        )
    return sum(_decode_partials(partials_df.toArrow()), np.zeros(length))


def _add_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrays = [array for batch in batches for array in _decode_partials(batch)]
    if arrays:
        # Shuffle order is nondeterministic, so sort to keep floating-point rounding reproducible.
        yield to_partial_batch(sum(sorted(arrays, key=zlib.crc32)))


def _decode_partials(partials: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer()) for value in partials[0])
