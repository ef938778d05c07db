"""Word shingling and corpus-wide detection of shingles that occur in more than one set.

A shared shingle is encoded as a *token*: a positive 64-bit integer with the shingle's level in the
high bits and its hash in the low bits. The level is ``floor(log2(frequency))``, where frequency is
the number of sets containing the shingle. Sorting tokens therefore gives a global rarest-first
order that is consistent across sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import to_blobs
from shelfrank.llm.columns import map_texts, uniform
from shelfrank.llm.hashing import rolling_hashes, scramble
from shelfrank.llm.ragged import (
    RaggedArray,
    to_struct_array,
    run_start_mask,
    group_runs,
)
from shelfrank.llm.texts import in_slices, utf8_bytes, find_word_spans
from shelfrank.session import shuffle_partitions

HASH_BITS = 57
POSTINGS_PER_TASK = 2_000_000
HOT_SHINGLE_SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 10
# Salt the most frequent shingles to limit skew: this many per bucket, capped at 16 MB in total.
# Any unsalted shingle accounts for under 1/16 of a bucket, or under a millionth of all postings.
HOT_SHINGLES_PER_BUCKET = 16
MAX_HOT_SHINGLES = 1 << 20
_TEXT_PER_BLOCK = 12 << 20


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """
    word_hashes = find_word_spans(utf8_bytes(pc.ascii_lower(texts))).hashes()
    return rolling_hashes(word_hashes, width).tally()[0]


def shingle_set_identity(width: int) -> Column:
    """Return a struct column of ``set_key`` (identical for equal shingle sets) and set ``size``."""

    def compute_key_and_size(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return to_struct_array(
            set_key=_compute_set_keys(sets).view(np.int64), size=sets.sizes
        )

    return map_texts(compute_key_and_size, "STRUCT<set_key BIGINT, size BIGINT>")


def level(token: Column) -> Column:
    """Return the approximate log2 of the number of sets that contain the token."""
    return F.shiftright(token, HASH_BITS)


def find_shared_tokens(docs: DataFrame, width: int, num_postings: int) -> DataFrame:
    """Return ``set_key`` and sorted ``tokens`` for each distinct set that has a shared shingle.

    This is the only shuffle that scales with text volume: about ``num_postings`` (shingle, set)
    pairs, packed into binary blocks and partitioned into buckets of bounded size.
    """
    num_buckets = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(num_postings / POSTINGS_PER_TASK),
    )
    max_hot_shingles = min(HOT_SHINGLES_PER_BUCKET * num_buckets, MAX_HOT_SHINGLES)
    counter = _ShingleFrequencyCounter(
        width, num_buckets, *_find_hot_shingles(docs, width, max_hot_shingles)
    )
    return (
        docs.select("text")
        .mapInArrow(counter.deal, "bucket INT, shingles BINARY, set_keys BINARY")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(counter.count, "set_key BIGINT, token BIGINT")
        .repartition("set_key")
        .groupBy("set_key")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )


def _compute_set_keys(sets: RaggedArray) -> np.ndarray:
    return scramble(sets.reduce())


def _find_hot_shingles(
    docs: DataFrame, width: int, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Return up to ``limit`` shingles that could skew a bucket, with estimated document counts.

    A small sample is enough, because the result only affects partitioning and token order.
    """

    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return sets.holding(sets.values.view(np.int64)).to_arrow()

    sample = docs.where(uniform("doc_id", "text") < HOT_SHINGLE_SAMPLE_FRACTION)
    sampled_shingles = sample.select(
        F.explode(map_texts(to_shingle_lists, "ARRAY<BIGINT>")).alias("shingle")
    )
    frequent_shingles = (
        sampled_shingles.groupBy("shingle")
        .count()
        .where(F.col("count") >= MIN_SAMPLE_HITS)
    )
    shingles, counts = (
        frequent_shingles.orderBy(F.desc("count"), "shingle")
        .limit(limit)
        .toArrow()
        .columns
    )
    return (
        pd.Index(np.asarray(shingles).view(np.uint64)),
        np.asarray(counts) / HOT_SHINGLE_SAMPLE_FRACTION,
    )


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    """The map and reduce sides of the shuffle that counts the sets containing each shingle."""

    width: int
    buckets: int
    hot: pd.Index
    hot_holders: np.ndarray

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack postings into blocks by bucket, salting hot shingles with their set key."""
        for texts in (
            chunk for batch in batches for chunk in in_slices(batch[0], _TEXT_PER_BLOCK)
        ):
            shingles, set_keys = self._postings(texts)
            salted_keys = shingles + set_keys * (self.hot.get_indexer(shingles) >= 0)
            bucket_ids = ((salted_keys >> 32) * self.buckets >> 32).astype(
                np.min_scalar_type(self.buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            blocks = group_runs(bucket_ids[order])
            yield pa.record_batch(
                {
                    "bucket": blocks.values[blocks.starts].astype(np.int32),
                    "shingles": to_blobs(shingles[order], blocks.sizes),
                    "set_keys": to_blobs(set_keys[order], blocks.sizes),
                }
            )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count one bucket's postings and emit ``set_key, token`` rows for the shared shingles."""
        blocks = [block for batch in batches for block in batch.to_pylist()]
        shingles, set_keys = (
            np.frombuffer(b"".join(block.pop(name) for block in blocks), np.uint64)
            for name in ("shingles", "set_keys")
        )
        order = np.argsort(shingles)
        posting_counts = group_runs(shingles[order]).sizes
        is_candidate = self.hot.get_indexer(shingles) >= 0
        is_candidate[order[(posting_counts > 1).repeat(posting_counts)]] = True
        shingles = shingles[is_candidate]
        set_keys = set_keys[is_candidate]

        order = np.lexsort((shingles, set_keys))
        order = order[run_start_mask(shingles[order]) | run_start_mask(set_keys[order])]
        shingles = shingles[order]
        set_keys = set_keys[order]
        _, shingle_ids, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        frequencies = frequencies[shingle_ids]
        hot_indices = self.hot.get_indexer(shingles)
        frequencies[hot_indices >= 0] = self.hot_holders[hot_indices[hot_indices >= 0]]

        tokens = np.log2(frequencies).astype(np.uint64) << HASH_BITS | shingles >> (
            64 - HASH_BITS
        )
        set_tokens = pa.record_batch(
            {"set_key": set_keys.view(np.int64), "token": tokens.view(np.int64)}
        )
        yield set_tokens.filter(frequencies > 1)

    def _postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's shingle and set key, deduplicating equal sets within ``texts``."""
        shingles, set_keys, seen_keys = [], [], set()
        for chunk in in_slices(texts):
            sets = shingle_sets(chunk, self.width)
            keys, rows = np.unique(_compute_set_keys(sets), return_index=True)
            is_new = np.array([key not in seen_keys for key in keys.tolist()])
            seen_keys.update(keys.tolist())
            sets = sets.take(rows[is_new])
            shingles.append(sets.values)
            set_keys.append(keys[is_new].repeat(sets.sizes))
        return np.concatenate(shingles), np.concatenate(set_keys)
