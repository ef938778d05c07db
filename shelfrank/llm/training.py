"""Shared classifier utilities: bounded sampling of labelled texts and margin calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import first_per_key
from shelfrank.llm.columns import map_texts, uniform
from shelfrank.llm.shingles import shingle_sets

_SHINGLE_WORDS = 5
_NEWTON_STEPS = 50
_L2_PENALTY = 1e-6


def sample_rows(df: DataFrame, sample_key: Column, n: int) -> DataFrame:
    """Return at most ``n`` rows with the lowest ``sample_key``, a uniform value between 0 and 1.

    Keys far above the expected cutoff are filtered out first, so few rows reach the final sort.
    """
    fraction = (2 * n + 100) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(n)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``doc_id, label, text, text_hash`` for a uniform sample of up to ``max_ids`` labelled ids.

    Labels other than 0 and 1 are ignored, and an id with both counts as 1. Exact duplicates and
    most near-duplicates share a ``text_hash`` and are deduplicated per label, so a large cluster
    is not mistaken for independent evidence. Only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = F.broadcast(sample_rows(valid_labels, uniform("doc_id"), max_ids))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text_hash = F.xxhash64(map_texts(_min_shingle_hashes, "BIGINT"), "label")
    sample = texts.join(sampled_labels, "doc_id").withColumn("text_hash", text_hash)
    return first_per_key(sample, ["text_hash"], ["doc_id"])


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        shingle_sets(texts, _SHINGLE_WORDS).reduce(np.minimum).view(np.int64)
    )


def collect_examples(sample: DataFrame, features: Column, limit: int) -> pa.Table:
    """Collect ``doc_id, label, features`` for at most ``limit`` texts, in deterministic order."""
    examples = sample.select(
        "doc_id", "label", "text_hash", F.explode(F.array(features))
    )
    collected = examples.orderBy("text_hash").limit(limit).toArrow()
    return collected.rename_columns({"col": "features"})


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Calibration(NamedTuple):
    """Platt scaling: a sigmoid that maps a classifier's margins to the probability of label 1."""

    slopes: tuple[float, ...] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, labels: np.ndarray, *margins: np.ndarray) -> Calibration:
        """Fit to out-of-sample margins, each computed without its own label.

        Targets are smoothed, which keeps the slopes finite when the classes are separable. A single
        class yields its smoothed base rate, and empty input yields a probability of 0.5.
        """
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        prior_log_odds = float(np.log((n_pos + 1) / (n_neg + 1)))
        if not n_pos or not n_neg:
            return cls((0.0,) * len(margins), prior_log_odds)
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        inputs = np.column_stack(margins)
        means = inputs.mean(axis=0)
        stds = inputs.std(axis=0) + 1e-9
        design = np.column_stack([(inputs - means) / stds, np.ones(len(labels))])
        initial_weights = np.append(np.zeros(len(margins)), prior_log_odds)
        weights = _logistic_regression(design, targets, initial_weights)
        slopes = weights[:-1] / stds
        return cls(tuple(slopes.tolist()), float(weights[-1] - slopes @ means))

    def probability(self, *margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each example."""
        terms = (
            slope * margin for slope, margin in zip(self.slopes, margins, strict=True)
        )
        return sigmoid(sum(terms, self.intercept))


def _logistic_regression(
    design: np.ndarray, targets: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method with a step-halving line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = initial_weights
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights
