"""Candidate generation jobs: popularity rankings, factor models, retrieval and sampling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.scratch import (
    materialize_scoped,
    materialize_with_shuffle_cleanup,
    scratch_scope,
)
from shelfrank.models.factors import FactorModel, fit_factors, fold_in_users
from shelfrank.operators import (
    approximate_retrieval,
    encoding,
    popularity,
    retrieval,
    sampling,
)
from shelfrank.plans import stages
from shelfrank.plans.preparation import min_support_filter
from shelfrank.plans.shop import ShopTables, resolve_outputs
from shelfrank.session import with_shuffle_cleanup
from shelfrank.settings import RetrievalSettings
from shelfrank.sources.tables import stage_table, write_report

POOL_SIZE = 50


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most popular training items, used as the baseline and cold-start fallback."""
    return ShopTables(spark, data_dir).popular


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most popular items for each date over a trailing seven-day window."""
    return popularity.trending_items(ShopTables(spark, data_dir).events)


def encode_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mappings between 64-bit user and item IDs and dense indices."""
    id_maps = encoding.encode_ids(ShopTables(spark, data_dir).train)
    return stage_table(id_maps, f"{resolve_outputs(spark, output_dir).models}/id_maps")


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-item matrix of summed event weights, keyed by dense indices."""
    return encoding.interaction_matrix(ShopTables(spark, data_dir).train)


def fit_factor_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save 64 latent factors for every user and item in the training set."""
    interactions = encoding.interaction_weights(ShopTables(spark, data_dir).train)
    model, _ = fit_factors(interactions, RetrievalSettings())
    saved_model = model.save(resolve_outputs(spark, output_dir).models)
    user_factors = saved_model.users.selectExpr(
        "'user' AS kind", "user_id AS entity_id", "factors"
    )
    return user_factors.union(
        saved_model.items.selectExpr("'item'", "item_id", "factors")
    )


def refit_stored_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start from the stored item factors on current training data; return the loss history."""

    def refit(session: SparkSession) -> DataFrame:
        interactions = materialize_scoped(
            session,
            lambda: encoding.interaction_weights(ShopTables(session, data_dir).train),
        )
        item_factors = ShopTables(session, data_dir).table("item_factors")
        model, losses = fit_factors(
            interactions, RetrievalSettings(), item_factors, precision="float64"
        )
        model.save(resolve_outputs(spark, output_dir).models)
        return losses

    return materialize_with_shuffle_cleanup(spark, refit)


def train_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the popularity and factor models, and retrieve 100 items per test user."""
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    return stages.train_retrieval(shop.train, shop.test, out, RetrievalSettings())


def train_unseen_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on users and items meeting minimum support, and retrieve 100 unseen items per user."""
    settings = RetrievalSettings()
    out = resolve_outputs(spark, output_dir)
    session = with_shuffle_cleanup(spark)
    interactions = materialize_scoped(
        session,
        lambda: encoding.interaction_weights(
            min_support_filter(session, data_dir), "weight"
        ),
    )
    matrix_stats = interactions.selectExpr(
        "count(DISTINCT user_id) AS users",
        "count(DISTINCT item_id) AS items",
        "count_if(weight != 0) AS non_zero_entries",
    )
    write_report(matrix_stats, f"{out.reports}/interaction_matrix")
    with scratch_scope(spark):
        stages.train_factors(
            interactions, partial(encoding.sorted_index, interactions), out, settings
        )
    model = FactorModel.load(spark, out.models)
    return retrieval.retrieve_candidates(
        model.users, model.items, settings.candidates, seen=interactions
    )


def retrieve_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrieve each user's exact top 100 items from the stored factors."""
    candidates = retrieval.retrieve_candidates(*ShopTables(spark, data_dir).factors)
    return stage_table(
        candidates, f"{resolve_outputs(spark, output_dir).tables}/retrieval_candidates"
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold in training users that have no stored factors, and retrieve their top 100 items.

    The model is not retrained. The new user factors are saved together with the existing ones.
    """
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    user_factors = shop.table("user_factors")
    item_factors = shop.table("item_factors")

    def compute_new_factors() -> DataFrame:
        new_user_events = shop.train.join(
            user_factors.select("user_id"), "user_id", "left_anti"
        )
        return fold_in_users(
            encoding.interaction_weights(new_user_events), item_factors
        )

    with scratch_scope(spark):
        new_factors = materialize_scoped(spark, compute_new_factors)
        float_factors = new_factors.withColumn(
            "factors", new_factors["factors"].cast("ARRAY<FLOAT>")
        )
        stage_table(
            user_factors.unionByName(float_factors), f"{out.models}/user_factors"
        )
        candidates = retrieval.retrieve_candidates(new_factors, item_factors)
        return stage_table(candidates, f"{out.tables}/new_user_candidates")


def retrieve_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each user's exact top 100 items, excluding those they have interacted with."""
    shop = ShopTables(spark, data_dir)
    return retrieval.retrieve_candidates(*shop.factors, seen=shop.events)


def approx_retrieve_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each user's approximate top 100 items by scoring only a subset of the catalog."""
    return approximate_retrieval.approx_retrieve_candidates(
        *ShopTables(spark, data_dir).factors
    )


def sample_exploration_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 50 catalog items for each requesting user without candidates."""
    shop = ShopTables(spark, data_dir)
    candidates = shop.table("candidate_pool")
    request_users = (
        shop.table("recommend_requests").select("user_id").dropna().distinct()
    )
    unmatched_users = request_users.join(
        candidates.select("user_id").distinct(), "user_id", "left_anti"
    )
    return sampling.sample_items(unmatched_users, candidates, POOL_SIZE)


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 50 unseen training items per test user as negative examples."""
    split = ShopTables(spark, data_dir).split
    return sampling.sample_items(split.test, split.train, POOL_SIZE, seen=split.active)
