"""Test alternating least squares (ALS) against a dense solver, and the learned factors' quality."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from shelfrank.plans import candidates
from shelfrank.plans.shop import ShopTables
from shelfrank.settings import RetrievalSettings
from tests.comparison import to_sorted_tuples

SETTINGS = RetrievalSettings(factors=8, iterations=3)
INTERACTIONS_SCHEMA = "user_id BIGINT, item_id BIGINT, weight DOUBLE"
LARGE_ID = 2**40


def fit_dense_als(
    weights: np.ndarray, item_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    preference = weights > 0
    confidence = np.where(weights > 0, weights, 1)
    penalty = SETTINGS.regularization * np.eye(SETTINGS.factors)

    def solve(fixed_factors, preferences, confidences):
        return np.array(
            [
                np.linalg.solve(
                    fixed_factors.T * c @ fixed_factors + penalty,
                    fixed_factors.T @ (c * p),
                )
                for p, c in zip(preferences, confidences)
            ]
        )

    losses = []
    for _ in range(SETTINGS.iterations):
        user_factors = solve(item_factors, preference, confidence)
        item_factors = solve(user_factors, preference.T, confidence.T)
        squared_norms = (user_factors**2).sum() + (item_factors**2).sum()
        weighted_error = (
            confidence * (preference - user_factors @ item_factors.T) ** 2
        ).sum()
        losses.append(weighted_error + SETTINGS.regularization * squared_norms)
    return user_factors, item_factors, losses


def solve_least_squares(item_factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    gram_matrix = item_factors.T * np.where(weights > 0, weights, 1) @ item_factors
    return np.linalg.solve(
        gram_matrix + 0.05 * np.eye(len(gram_matrix)), item_factors.T @ weights
    )


def vectors(factors_df) -> np.ndarray:
    return np.array([factors for _, factors in to_sorted_tuples(factors_df)])


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    """Return a user-item weight matrix, with NaN for missing interactions.

    User 0 interacts with nearly every item, and item 0 with nearly every user. User 1 has a
    single interaction, with weight 0.
    """
    rng = np.random.default_rng(0)
    matrix = rng.choice([np.nan, 0, 0.5, 1, 2, 7], (40, 30), p=[0.9, *[0.02] * 5])
    matrix[0, :-1], matrix[:, 0], matrix[1], matrix[:, -1] = 2, 3, np.nan, np.nan
    matrix[1, -1] = 0
    return matrix


@pytest.fixture(scope="module")
def pairs(spark, weights):
    observed = np.argwhere(~np.isnan(weights)).tolist()
    return spark.createDataFrame(
        [(u - 5, i * LARGE_ID, weights[u, i].item()) for u, i in observed],
        INTERACTIONS_SCHEMA,
    )


def test_refit_releases_cleaned_events_and_shuffle_data(
    spark, small_shop, leftovers, monkeypatch
):
    monkeypatch.setattr(candidates, "RetrievalSettings", lambda: SETTINGS)
    assert (
        len(candidates.refit_stored_factors(spark, small_shop).collect())
        == SETTINGS.iterations
    )
    assert not {"user_id", "partner"} & leftovers.columns()
    assert (
        leftovers.shuffles() <= 2
    ), "Only those of the two sides' cached links may stay."


def test_fold_in_returns_exact_top_items_and_appends_new_user_factors(
    spark, medium_shop, tmp_path
):
    shop = ShopTables(spark, medium_shop)
    result = candidates.fold_in_new_users(spark, medium_shop, str(tmp_path)).toPandas()
    existing_factors = to_sorted_tuples(shop.table("user_factors"))
    item_factors_df = shop.table("item_factors")
    item_ids = [item_id for (item_id,) in to_sorted_tuples(item_factors_df, "item_id")]
    item_factors = vectors(item_factors_df)
    events = shop.train.toPandas()
    events = events[
        events.item_id.isin(item_ids) & ~events.user_id.isin(dict(existing_factors))
    ]
    interactions = events.pivot_table("event_weight", "user_id", "item_id", "sum")
    interactions = (
        interactions.reindex(columns=item_ids)
        .fillna(0)
        .loc[lambda rows: rows.sum(axis=1) > 0]
    )

    assert sorted(set(result.user_id)) == list(interactions.index) != []
    for user_id, top_items in result.sort_values("rank").groupby("user_id"):
        scores = item_factors @ solve_least_squares(
            item_factors, interactions.loc[user_id].to_numpy()
        )
        expected_scores = scores[np.searchsorted(item_ids, top_items.item_id)]
        np.testing.assert_allclose(
            top_items.retrieval_score, expected_scores, atol=1e-9
        )
        np.testing.assert_allclose(
            top_items.retrieval_score, -np.sort(-scores)[:100], atol=1e-9
        )
    saved_factors = dict(
        to_sorted_tuples(spark.read.parquet(f"{tmp_path}/models/user_factors"))
    )
    assert (
        saved_factors.keys() == {*dict(existing_factors), *interactions.index}
        and dict(existing_factors).items() <= saved_factors.items()
    )
