"""Quality filtering with two fixed rules and gradient-boosted trees over document statistics.

Features with an unambiguous effect on quality have monotonic constraints, so more symbols,
uppercase letters or repetition can never raise a score, even when few such texts are labelled.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.core.arrays import to_list_array, flat
from shelfrank.llm.boosting import (
    FALLING,
    FREE,
    RISING,
    BoostingSettings,
    Forest,
    fit_forest,
)
from shelfrank.llm.columns import annotate_documents, map_texts
from shelfrank.llm.ragged import to_struct_array
from shelfrank.llm.text_statistics import TextStatistics, measure
from shelfrank.llm.training import collect_examples, sample_labelled_texts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each feature is a ratio of two statistics, given as (numerator, denominator).
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": FALLING,
    "duplicate_line_share": FALLING,
    "repeated_word_share": FALLING,
    "top_word_share": FALLING,
    "distinct_word_share": RISING,
    "capital_share": FALLING,
}

_PREDICTION_SCHEMA = "base_failed BOOLEAN, kept BOOLEAN, quality_score DOUBLE"
_STATISTICS_SCHEMA = ", ".join(f"{name} BIGINT" for name in TextStatistics._fields)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    monotonic_constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the model on at most ``max_examples`` documents in ``labels`` (``doc_id, quality``).

    Features, not texts, are collected to the driver. Null labels are ignored. With no labels,
    every text scores 0.5, so only the fixed rules decide which documents are kept.
    """
    if unknown_features := monotonic_constraints.keys() - FEATURES.keys():
        raise ValueError(f"Unknown features: {', '.join(sorted(unknown_features))}.")
    features = map_texts(
        lambda texts: to_list_array(build_feature_matrix(measure(texts))),
        "ARRAY<DOUBLE>",
    )
    sample = sample_labelled_texts(docs, labels, "quality", max_examples)
    examples = collect_examples(sample, features, max_examples)
    feature_matrix = flat(examples["features"]).reshape(-1, len(FEATURES))
    constraints = [monotonic_constraints.get(name, FREE) for name in FEATURES]
    return fit_forest(
        feature_matrix, np.asarray(examples["label"]), constraints, settings
    )


def apply_quality_rules(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add or replace the text statistics, ``base_failed``, ``kept`` and ``quality_score`` columns.

    ``base_failed`` flags texts with fewer than 20 words or over 30% of their words in repeated
    n-grams. This includes null and empty texts, whose counts are 0. Other texts are ``kept`` if
    they score at least ``min_score``. All rows are returned, including duplicates, and empty input
    gives empty output. No shuffle is needed. Memory use is about 15 times the size of a text.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        stats = measure(texts)
        is_repetitive = 100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
        base_failed = (stats.n_words < MIN_WORDS) | is_repetitive
        scores = forest.probability(build_feature_matrix(stats))
        is_kept = ~base_failed & (scores >= min_score)
        return to_struct_array(
            **stats._asdict(),
            base_failed=base_failed,
            kept=is_kept,
            quality_score=scores,
        )

    return annotate_documents(
        docs, score_texts, f"{_STATISTICS_SCHEMA}, {_PREDICTION_SCHEMA}"
    )


def build_feature_matrix(statistics: TextStatistics) -> np.ndarray:
    """Return a matrix with one row per text and one column per feature, treating 0/0 as 0."""
    counts = statistics._asdict()
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(ratios)
