"""Audit how document filters overlap and what each one removes under every possible ordering.

A single pass counts the documents in each group (``part``) by the combination of filters they fail.
The counts form a tensor with one axis of length two per filter. Every audit metric is a tensor
contraction that selects "passes", "fails" or "either" along each axis, so evaluating all orderings
adds no per-document cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import flat, list_lengths
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join

# Selector vectors for contracting the count tensor along one filter's axis.
PASSES, FAILS, EITHER = (1, 0), (0, 1), (1, 1)

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOL_PATTERN = "[#$%&*|]"
_ROWS_AT_ONCE = 1 << 16


def audit_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run :func:`audit_filters` on five common filters per ``source``, with losses by label.

    A removes short texts, B repetitive texts, C texts with many capitals, D texts with symbols, and
    E exact duplicates of a text with a smaller ``doc_id`` anywhere in ``docs``. Null text is
    treated as empty, and texts are never truncated. Repeated rows are all counted, but E does not
    treat them as duplicates of each other, since neither id is smaller. A row with a null id is
    neither a duplicate nor an original. A document is good or toxic if any of its rows in
    ``labels`` has that label set to 1. Other columns are ignored.
    """
    metrics = materialize(_compute_filter_metrics(docs))
    first_ids = metrics.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    joined = salted_lookup_join(metrics, first_ids, "digest", salt="row")
    joined = salted_lookup_join(joined, doc_labels, "doc_id", salt="row", probe=metrics)
    filters = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > MAX_CAPITALS_PERCENT * F.col("n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("doc_id") > F.col("first_id"),
    }
    loss_conditions = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(joined, filters, F.col("source"), loss_conditions)


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps each filter name to the condition under which a row fails; ``filter_order``
    concatenates these names. The counts are ``kept`` (rows remaining after the step), ``removed``
    (rows dropped by it), ``redundant`` (rows that fail its filter but were removed earlier),
    ``unique_fails`` (rows that fail only its filter), and ``shapley`` (the filter's removals summed
    over all orderings). Each entry in ``loss_conditions`` adds a count of the removed rows that
    meet that condition. A null condition is treated as false, a null ``part`` becomes the empty
    string, and empty input gives empty output.
    """
    loss_conditions = loss_conditions or {}
    steps = _FilterSteps(list(filters))
    failure_bitmask = F.lit(0)
    for fail_condition in filters.values():
        failure_bitmask = 2 * failure_bitmask + F.when(fail_condition, 1).otherwise(0)
    counts = F.array(F.count("*"), *map(F.count_if, loss_conditions.values()))
    tensors = (
        df.groupBy(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            failure_bitmask.alias("cell"),
        )
        .agg(counts.alias("counts"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("cell", "counts")).alias("cells"))
    )
    metric_names = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    ]

    def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _ROWS_AT_ONCE // len(steps.numbers) + 1
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield steps.report(batch.slice(start, chunk_size), metric_names)

    metrics_ddl = ", ".join(f"{name} BIGINT" for name in metric_names)
    return tensors.mapInArrow(
        build_report, f"part STRING, filter_order STRING, step INT, {metrics_ddl}"
    )


class _FilterSteps:
    """All steps of all filter orderings, with masks of the filters run at or before each step."""

    def __init__(self, names: Sequence[str]) -> None:
        orders = np.array(list(permutations(range(len(names)))))
        self.orders = ["".join(order) for order in permutations(names) for _ in names]
        self.numbers = np.tile(
            np.arange(1, len(names) + 1, dtype=np.int32), len(orders)
        )
        positions = (orders.argsort(axis=1) + 1).repeat(len(names), axis=0).T
        self._is_now, self._is_earlier = (
            positions == self.numbers,
            positions < self.numbers,
        )

    def report(
        self, parts: pa.RecordBatch, metric_names: Sequence[str]
    ) -> pa.RecordBatch:
        """Compute the audit rows for a batch of parts."""
        tensors = self._tensors(parts["cells"])
        row_counts = tensors[:1]
        (kept,) = self._contract(row_counts, earlier=PASSES, now=PASSES, later=EITHER)
        removed, *losses = self._contract(
            tensors, earlier=PASSES, now=FAILS, later=EITHER
        )
        (total_fails,) = self._contract(
            row_counts, earlier=EITHER, now=FAILS, later=EITHER
        )
        (unique_fails,) = self._contract(
            row_counts, earlier=PASSES, now=FAILS, later=PASSES
        )
        shapley = removed @ self._is_now.T @ self._is_now
        values = (kept, removed, total_fails - removed, unique_fails, *losses, shapley)
        part_indices, step_indices = np.indices(kept.shape).reshape(2, -1)
        return pa.record_batch(
            {
                "part": parts["part"].take(part_indices),
                "filter_order": pa.array(self.orders).take(step_indices),
                "step": self.numbers[step_indices],
                **{
                    name: value.ravel()
                    for name, value in zip(metric_names, values, strict=True)
                },
            }
        )

    def _tensors(self, cells: pa.Array) -> np.ndarray:
        """Build a dense tensor indexed by count type, part, and each filter's pass/fail result."""
        bitmasks, counts = cells.flatten().flatten()
        counts = flat(counts).reshape(len(bitmasks), -1)
        n_filters = len(self._is_now)
        dense = np.zeros((counts.shape[1], len(cells), 2**n_filters), np.int64)
        dense[:, np.arange(len(cells)).repeat(list_lengths(cells)), bitmasks] = counts.T
        return dense.reshape(*dense.shape[:2], *[2] * n_filters)

    def _contract(
        self, tensors: np.ndarray, earlier: tuple, now: tuple, later: tuple
    ) -> np.ndarray:
        """Count rows per step with the given results for the earlier, current and later filters."""
        other_selectors = np.where(self._is_earlier[..., None], earlier, later)
        selectors = np.where(self._is_now[..., None], now, other_selectors)
        step_axis = len(selectors)
        operands = [tensors, [..., *range(len(selectors))]]
        for axis, selector in enumerate(selectors):
            operands += [selector, [step_axis, axis]]
        return np.einsum(*operands, [..., step_axis])


def _compute_filter_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-document metrics the filters need, so the text itself is never shuffled."""
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
        "n_chars": F.length("text"),
    }
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.col("text").rlike(SYMBOL_PATTERN).alias("has_symbol"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
