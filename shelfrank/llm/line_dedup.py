"""Deduplicate repeated runs of lines by winnowing over line hashes.

A window is the shortest run that meets the removal thresholds and starts or ends at a given line.
Each window selects its minimum line hash as a fingerprint, so two occurrences of such a run have a
fingerprint at the same relative position. Positions are joined on fingerprint, which filters out
most of the corpus. Each match is then extended in both directions to the bounds of the windows
that selected it, and compared with the earliest position that has the same extension. Overlapping
extensions are merged into complete repeated runs.

Each position is compared only with the earliest occurrence, never pairwise, so a line that appears
in a third of all documents costs no more per occurrence than any other.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import positions_within_groups
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import lookup_join, salted_lookup_join
from shelfrank.llm.columns import document_key, to_keyed_rows, map_texts
from shelfrank.llm.hashing import span_hashes
from shelfrank.llm.ragged import RaggedArray, to_struct_array, concat_ranges, group_runs
from shelfrank.llm.texts import (
    line_spans_of_text,
    utf8_bytes,
    find_word_spans,
    word_starts_by_line,
)

# ``context`` holds the line hashes around a fingerprint; each extension is a slice of it.
_POSITIONS_TYPE = """ARRAY<STRUCT<
    fingerprint BIGINT,
    context ARRAY<BIGINT>,
    extensions ARRAY<STRUCT<start INT, size INT, first_line INT, last_line INT>>
>>"""
_DEDUP_RESULT_TYPE = (
    "STRUCT<text STRING, removed_runs ARRAY<STRUCT<first_line INT, last_line INT>>>"
)


@dataclass(frozen=True)
class RunThresholds:
    """A repeated run is removed if it has at least ``min_lines`` lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError("A run needs at least one line and one word.")


def remove_repeated_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove from ``text`` every run of lines that meets the thresholds and also occurs earlier.

    Earlier means in a document with a lower id (nulls last), or earlier in the same document.
    Lines are compared with leading and trailing whitespace stripped. Blank lines are ignored when
    matching and are removed only between two removed lines. Adds or replaces ``removed_runs``
    (0-based inclusive line ranges) and ``n_lines_removed``; all other columns are unchanged.

    Every row is returned; a fully duplicated document ends up with empty text. Null and empty
    texts are unchanged. Rows with the same id and text are treated as one document and get the
    same result. Empty input returns an empty DataFrame.
    """
    sorted_windows = F.sort_array(F.collect_list(F.struct("first_line", "last_line")))
    runs_to_remove = (
        find_repeated_windows(docs, thresholds)
        .groupBy("document")
        .agg(sorted_windows.alias("runs"))
    )
    # The runs grow with the corpus, so never broadcast them; a hash join avoids sorting the texts.
    joined = lookup_join(
        to_keyed_rows(docs),
        materialize(runs_to_remove).hint("shuffle_hash"),
        "document",
    )
    affected_text = F.when(F.col("runs").isNotNull(), F.col("row.text"))
    deduplicated = joined.select(
        "row",
        F.inline(
            F.array(
                F.arrow_udf(_remove_windows, _DEDUP_RESULT_TYPE)(affected_text, "runs")
            )
        ),
    )
    n_lines_removed = F.expr(
        "aggregate(removed_runs, 0L, (n, r) -> n + r.last_line - r.first_line + 1)"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce("text", "row.text"))
        .withField("n_lines_removed", n_lines_removed)
        .withField("removed_runs", F.col("removed_runs"))
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def find_repeated_windows(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``document, first_line, last_line`` for each window that duplicates an earlier one."""
    winnowed = map_texts(lambda texts: _winnow(texts, thresholds), _POSITIONS_TYPE)
    keyed_docs = docs.select(document_key(), "text")
    positions = materialize(keyed_docs.select("document", F.inline(winnowed)))
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    salt = F.xxhash64("document", "extensions")
    matches = salted_lookup_join(
        positions, duplicate_fingerprints, "fingerprint", "left_semi", salt=salt
    )
    candidates = materialize(
        matches.select("document", "context", F.inline("extensions")).select(
            F.xxhash64(F.slice("context", F.col("start") + 1, F.col("size"))).alias(
                "run"
            ),
            F.struct("document", "first_line", "last_line").alias("place"),
        )
    )
    first_occurrences = candidates.groupBy("run").agg(F.min("place").alias("earliest"))
    joined = salted_lookup_join(
        candidates, first_occurrences, "run", "inner", salt="place"
    )
    return joined.where("place > earliest").select("place.*")


def _winnow(texts: pa.Array, thresholds: RunThresholds) -> pa.Array:
    """Return each text's fingerprint positions, with the line ranges a match can extend over."""
    hashes, line_numbers, word_counts = _hash_nonblank_lines(texts)
    hash_values, (starts, ends) = hashes.values, _minimal_windows(
        hashes, word_counts, thresholds
    )
    min_indices = starts
    for step in range(1, (ends - starts).max(initial=0)):
        candidates = np.minimum(starts + step, ends - 1)
        min_indices = np.where(
            hash_values[candidates] <= hash_values[min_indices], candidates, min_indices
        )
    order = np.argsort(min_indices, kind="stable")
    min_indices = min_indices[order]
    starts = starts[order]
    ends = ends[order]

    windows = group_runs(min_indices)
    context_starts = windows.holding(starts).reduce(np.minimum)
    context_ends = windows.holding(ends).reduce(np.maximum)
    extensions = to_struct_array(
        start=(starts - context_starts.repeat(windows.sizes)).astype(np.int32),
        size=(ends - starts).astype(np.int32),
        first_line=line_numbers[starts],
        last_line=line_numbers[ends - 1],
    )
    fingerprints = hashes.at(min_indices[windows.starts])
    positions = to_struct_array(
        fingerprint=fingerprints.values,
        context=RaggedArray.of_sizes(
            hash_values[concat_ranges(context_starts, context_ends - context_starts)],
            context_ends - context_starts,
        ).to_arrow(),
        extensions=windows.holding(extensions).to_arrow(),
    )
    return fingerprints.holding(positions).to_arrow()


def _minimal_windows(
    hashes: RaggedArray, word_counts: np.ndarray, thresholds: RunThresholds
) -> np.ndarray:
    """Return the bounds of the shortest qualifying runs that start or end at each line."""
    line_indices = np.arange(len(word_counts))
    cumulative_words = np.cumsum(word_counts)
    words_before = cumulative_words - word_counts
    last_by_words = np.searchsorted(
        cumulative_words, words_before + thresholds.min_words
    )
    first_by_words = (
        np.searchsorted(words_before, cumulative_words - thresholds.min_words, "right")
        - 1
    )
    starts = np.append(
        line_indices,
        np.maximum(first_by_words, line_indices - thresholds.min_lines + 1),
    )
    ends = (
        np.append(
            np.minimum(last_by_words, line_indices + thresholds.min_lines - 1),
            line_indices,
        )
        + 1
    )
    text_indices = np.tile(hashes.owners, 2)
    within_text = (starts >= hashes.offsets[text_indices]) & (
        ends <= hashes.offsets[text_indices + 1]
    )
    return np.unique([starts[within_text], ends[within_text]], axis=1)


def _hash_nonblank_lines(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the hash (after stripping), line number and word count of each non-blank line."""
    text_bytes = utf8_bytes(texts)
    word_spans = find_word_spans(text_bytes)
    line_spans = line_spans_of_text(text_bytes)
    words_by_line = word_starts_by_line(word_spans, line_spans)
    is_nonblank = words_by_line.sizes > 0
    first_word = words_by_line.starts[is_nonblank]
    last_word = words_by_line.offsets[1:][is_nonblank] - 1
    starts = words_by_line.values[first_word]
    sizes = words_by_line.values[last_word] + word_spans.sizes[last_word] - starts
    hashes = span_hashes(text_bytes.values, starts, sizes).view(np.int64)
    line_numbers = positions_within_groups(line_spans.starts.sizes)[is_nonblank].astype(
        np.int32
    )
    return (
        line_spans.starts.where(is_nonblank).holding(hashes),
        line_numbers,
        words_by_line.sizes[is_nonblank],
    )


def _remove_windows(texts: pa.Array, windows: pa.Array) -> pa.Array:
    run_type = pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
    pairs = zip(texts.to_pylist(), windows.to_pylist())
    results = [
        _remove_lines(text, text_windows) if text_windows else (None, [])
        for text, text_windows in pairs
    ]
    return pa.array(
        results, pa.struct({"text": texts.type, "removed_runs": pa.list_(run_type)})
    )


def _remove_lines(text: str, windows: list[dict]) -> tuple[str, list[dict]]:
    """Remove the sorted ``windows`` and return the remaining text and the merged runs."""
    lines = text.split("\n")
    kept_lines = []
    merged_runs = []
    next_line = 0
    for window in windows:
        gap = lines[next_line : window["first_line"]]
        if not merged_runs or "".join(gap).strip(string.whitespace):
            kept_lines += gap
            merged_runs.append(window)
        next_line = max(next_line, window["last_line"] + 1)
        merged_runs[-1]["last_line"] = next_line - 1
    return "\n".join(kept_lines + lines[next_line:]), merged_runs
