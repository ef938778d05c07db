"""Tests for LambdaMART training: exact boosting steps, limits, holdout accuracy and skewed list sizes."""

from __future__ import annotations

import json
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.core import arrays
from shelfrank.core.scratch import materialize
from shelfrank.models.trees import Ranker, leaf_values, reached_nodes
from shelfrank.settings import RankingSettings

FEATURES = ("logged", "signal", "gappy")
SETTINGS = RankingSettings(
    max_trees=6, learning_rate=0.3, max_leaves=6, feature_share=1.0
)
HOLDOUT_PREDICATE = "user_id % 4 = 0"


@pytest.fixture(scope="module")
def judged(spark):
    """Return synthetic candidates with relevance labels.

    Relevance is highest when ``signal`` is near 0.5 and ``gappy`` is null; ``logged`` is noise.
    Users 0 and 1 have ten times as many candidates as the others.
    """

    def uniform_expr(seed: int) -> str:
        return f"pmod(xxhash64(id, {seed}), 1000) / 1000"

    return materialize(
        spark.range(4000).selectExpr(
            "id AS candidate_id",
            "if(id < 800, id % 2, id div 40) AS user_id",
            f"{uniform_expr(1)} AS logged",
            f"{uniform_expr(2)} AS signal",
            f"if({uniform_expr(3)} < 0.1, NULL, {uniform_expr(4)}) AS gappy",
            f"int({uniform_expr(5)} < 0.1) AS luck",
            "int(abs(signal - 0.5) < 0.1) + int(gappy IS NULL) + luck AS relevance",
        )
    )


def brute_force_lambdas(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    ranks = np.argsort(np.argsort(-scores, kind="stable"))
    discounts = 1 / np.log2(np.arange(len(ranks)) + 2)
    gains = 2.0**labels - 1
    ideal_dcg = np.sort(gains)[::-1] @ discounts
    discount_diffs = np.subtract.outer(discounts[ranks], discounts[ranks])
    delta_ndcg = abs(np.subtract.outer(gains, gains) * discount_diffs) / (
        ideal_dcg or 1
    )
    rho = np.greater.outer(labels, labels) / (
        1 + np.exp(np.subtract.outer(scores, scores))
    )
    lambdas = rho * delta_ndcg
    hessians = rho * (1 - rho) * delta_ndcg
    return np.array(
        [lambdas.sum(1) - lambdas.sum(0), hessians.sum(1) + hessians.sum(0)]
    )


def assert_same_trees(actual: Ranker, expected: Ranker) -> None:
    assert len(actual.trees) == len(expected.trees)
    for actual_tree, expected_tree in zip(actual.trees, expected.trees):
        np.testing.assert_allclose(
            np.array(actual_tree), np.array(expected_tree), 1e-9, 1e-12
        )


def brute_force_best_gain(
    columns: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, bin_edges
) -> float:
    """Return the highest gain over all valid splits, found by exhaustive search."""
    best_gain = 0.0
    for values, thresholds in zip(columns, bin_edges):
        non_null_left = values <= thresholds[:, None]
        for left_mask in (non_null_left, non_null_left | np.isnan(values)):
            child_stats = [
                (mask.sum(1), mask @ gradient, mask @ hessian)
                for mask in (left_mask, ~left_mask)
            ]
            is_valid = np.all(
                [
                    (count >= 20) & (hess_sum >= 0.001)
                    for count, _, hess_sum in child_stats
                ],
                0,
            )
            split_scores = sum(
                grad_sum[is_valid] ** 2 / hess_sum[is_valid]
                for _, grad_sum, hess_sum in child_stats
            )
            if is_valid.any():
                best_gain = max(
                    best_gain, split_scores.max() - gradient.sum() ** 2 / hessian.sum()
                )
    return best_gain


@pytest.mark.parametrize("tasks", [3, 12])
def test_large_histograms_are_reduced_to_one_row_before_collect(
    spark, monkeypatch, tasks
):
    ones = np.ones(50_000)
    df_class = type(spark.range(0))
    collected = []
    partials_df = spark.range(0, tasks, 1, tasks).select(
        F.lit(ones.tobytes()).alias("partial")
    )
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    assert (arrays.sum_partials(partials_df, tasks, len(ones)) == tasks).all()
    assert [len(table) for table in collected] == [1]


def test_argsort_within_groups_is_stable_for_mixed_group_sizes():
    sizes = np.array([1, 7, 4, 300, 2, 5, 290])
    keys = np.random.default_rng(0).integers(-3, 3, sizes.sum()) / 2
    expected = np.lexsort((keys, np.arange(len(sizes)).repeat(sizes)))
    assert arrays.argsort_within_groups(keys, sizes).tolist() == expected.tolist()
