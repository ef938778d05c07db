"""Batch serving: personalized recommendations, the popularity fallback and explanations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import score_desc_order, rank_within_groups, top_k
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions.catalog import NO_CATEGORY, placeholder_category
from shelfrank.functions.numeric import nested_literal, round_half_even
from shelfrank.models.trees import Ranker, score_candidates
from shelfrank.operators.sessions import SESSION_FEATURES
from shelfrank.settings import DEFAULT_TOP_K, MAX_TOP_K, ServingSettings

SCORE_DECIMALS = 4
RESPONSES_SCHEMA = """request_id BIGINT, user_id BIGINT,
    recommendations ARRAY<STRUCT<
        rank INT, item_id BIGINT, score DOUBLE, category_id BIGINT, category_is_placeholder BOOLEAN
    >>,
    fallback_used BOOLEAN, is_cold_start BOOLEAN"""
# Flattened response columns for callers that do not display categories.
BRIEF_RESPONSE_COLUMNS = (
    "request_id",
    "rank",
    "user_id",
    "item_id",
    "score",
    "fallback_used",
)

# Minimum scores for the first and second confidence tiers.
TIER_1_SCORE = 0.85
TIER_2_SCORE = 0.70
# One template per tier; the format arguments are the score, category id and item id.
EXPLANATION_TEMPLATES = (
    "A top pick with a score of %1$s: it is among the best matches in category %2$s.",
    "Item %3$s is a good match in category %2$s, with a score of %1$s.",
    "A suggestion to explore: with a score of %1$s it is a looser match.",
)


def top_k_lists(
    scored: DataFrame, k: int = DEFAULT_TOP_K, owner: str = "user_id"
) -> DataFrame:
    """Return the top ``k`` rows per ``owner`` by ``pred_score``, with a rounded ``score``."""
    ranked = top_k(scored, [owner], score_desc_order("pred_score"), k)
    return ranked.withColumn(
        "score", round_half_even(F.col("pred_score"), SCORE_DECIMALS)
    )


def with_retrieval_rank(candidates: DataFrame) -> DataFrame:
    """Add each candidate's rank within its user's list before re-ranking."""
    ranked = rank_within_groups(
        candidates, "user_id", score_desc_order("retrieval_score"), "retrieval_rank"
    )
    return ranked.withColumn("retrieval_rank", F.col("retrieval_rank").cast("int"))


def personal_lists(scored: DataFrame, owner: str = "user_id") -> DataFrame:
    """Collect the top ``MAX_TOP_K`` items per ``owner`` into an array to slice per request."""
    has_category = "category_id" in scored.columns
    category = F.col("category_id") if has_category else F.lit(NO_CATEGORY).cast("long")
    entry = _recommendation_struct(
        F.col("rank"), F.col("item_id"), F.col("score"), category
    )
    return (
        top_k_lists(scored, MAX_TOP_K, owner)
        .groupBy(owner)
        .agg(F.sort_array(F.collect_list(entry)).alias("personal"))
    )


def fallback_list(item_ids: Sequence[int], length: Column | int) -> Column:
    """Build the list for users without candidates, using ``1 / rank`` in place of model scores."""

    def build_entry(item_id: Column, index: Column) -> Column:
        score = round_half_even(1 / (index + 1), SCORE_DECIMALS)
        return _recommendation_struct(
            index + 1, item_id, score, F.lit(NO_CATEGORY).cast("long")
        )

    return F.transform(
        F.slice(nested_literal(list(item_ids), "ARRAY<BIGINT>"), 1, length), build_entry
    )


def cold_start_recommendations(users: DataFrame, item_ids: Sequence[int]) -> DataFrame:
    """Explode the fallback list into one row per user and item."""
    recommendations = users.select(
        "user_id", F.inline(fallback_list(item_ids, len(item_ids)))
    )
    return recommendations.drop("category_is_placeholder")


def validate_requests(
    requests: DataFrame, default_top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Fill in the default ``top_k`` and add ``reject_reason``, null for a valid request."""
    reason = F.when(F.col("user_id").isNull(), "missing_user_id").when(
        ~F.col("top_k").between(1, MAX_TOP_K), "top_k_out_of_range"
    )
    return requests.fillna(default_top_k, ["top_k"]).withColumn("reject_reason", reason)


def is_reserved(settings: ServingSettings) -> Column:
    """Return whether ``user_id`` is in a reserved range that is never personalized."""
    user_id = F.col("user_id")
    in_reserved_range = (user_id <= F.lit(settings.cold_ids_up_to)) | (
        user_id >= F.lit(settings.cold_ids_from)
    )
    return F.coalesce(in_reserved_range, F.lit(False))


def recommend(
    requests: DataFrame,
    personalized_lists: DataFrame,
    fallback_ids: Sequence[int],
    always_cold: Column | None = None,
) -> DataFrame:
    """Build one nested response per valid request, from :func:`personal_lists` or the fallback.

    ``always_cold`` is a predicate on ``user_id`` for ids that are never personalized, such as the
    ranges reserved for anonymous or test traffic.
    """
    if always_cold is not None:
        personalized_lists = personalized_lists.where(~always_cold)
    is_cold_start = F.col("personal").isNull()
    return salted_lookup_join(
        requests, personalized_lists, "user_id", salt="request_id"
    ).select(
        "request_id",
        "user_id",
        _personalized_or_fallback(fallback_ids).alias("recommendations"),
        is_cold_start.alias("fallback_used"),
        is_cold_start.alias("is_cold_start"),
    )


def recommend_in_session(
    requests: DataFrame,
    candidates: DataFrame,
    ranker: Ranker | None,
    fallback_ids: Sequence[int],
) -> DataFrame:
    """Add ``recommendations`` and ``fallback_used`` to requests with session features.

    ``requests`` must be valid and materialized. Their session features override those stored with
    the candidates. Requests with the same user and session features share a context key
    (``situation``), and candidates are scored once per key.
    """
    context_key = F.concat_ws(" ", "user_id", *SESSION_FEATURES).alias("situation")
    contexts = requests.select(context_key, "user_id", *SESSION_FEATURES).distinct()
    base_candidates = candidates.drop(*SESSION_FEATURES)
    context_candidates = salted_lookup_join(
        materialize(contexts), base_candidates, "user_id", "inner", salt="situation"
    )
    scored = score_candidates(context_candidates, ranker).select(
        "situation", "item_id", "pred_score"
    )
    personalized_lists = personal_lists(scored, owner="situation")
    joined = salted_lookup_join(
        requests.select("*", context_key),
        personalized_lists,
        "situation",
        salt="request_id",
    )
    response_cols = {
        "recommendations": _personalized_or_fallback(fallback_ids),
        "fallback_used": F.isnull("personal"),
    }
    return joined.withColumns(response_cols).select(*requests.columns, *response_cols)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten responses to one row per request and rank."""
    return responses.select("*", F.inline("recommendations")).select(
        "request_id",
        "rank",
        "user_id",
        "item_id",
        "score",
        "category_id",
        "category_is_placeholder",
        "fallback_used",
        "is_cold_start",
    )


def validate_explain_requests(requests: DataFrame) -> DataFrame:
    """Add ``reject_reason``, null for a request that has both ``item_id`` and ``score``."""
    reason = F.when(F.col("item_id").isNull(), "missing_item_id").when(
        F.col("score").isNull(), "missing_score"
    )
    return requests.withColumn("reject_reason", reason)


def explain_tiers(requests: DataFrame) -> DataFrame:
    """Return a confidence tier, based only on the score, and an explanation per valid request."""
    score, item_id = F.col("score"), F.col("item_id")
    tier = F.when(score >= TIER_1_SCORE, 1).when(score >= TIER_2_SCORE, 2).otherwise(3)
    category = F.coalesce(F.nullifzero("category_id"), placeholder_category(item_id))
    formatted_score = F.replace(F.format_number(score, 3), F.lit(","))
    template = F.element_at(
        nested_literal(list(EXPLANATION_TEMPLATES), "ARRAY<STRING>"), tier
    )
    return requests.select(
        "request_id",
        "item_id",
        tier.alias("tier"),
        category.alias("category_id"),
        F.printf(template, formatted_score, category, item_id).alias("explanation"),
    )


def _personalized_or_fallback(fallback_ids: Sequence[int]) -> Column:
    length = F.col("top_k")
    return F.coalesce(
        F.slice("personal", 1, length), fallback_list(fallback_ids, length)
    )


def _recommendation_struct(
    rank: Column, item_id: Column, score: Column, category: Column
) -> Column:
    is_category_missing = category == NO_CATEGORY
    return F.struct(
        rank.alias("rank"),
        item_id.alias("item_id"),
        score.alias("score"),
        F.when(is_category_missing, placeholder_category(item_id))
        .otherwise(category)
        .alias("category_id"),
        is_category_missing.alias("category_is_placeholder"),
    )
