"""User and item features, and the ranker's training dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import first_per_key
from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions.catalog import NO_CATEGORY, parse_category
from shelfrank.functions.events import funnel_counts, rate_per_view
from shelfrank.functions.numeric import round_half_even
from shelfrank.functions.times import DAY_MS

USER_FEATURES = (
    "user_total_events",
    "user_views",
    "user_cart_adds",
    "user_transactions",
    "user_days_since_last_event",
)
ITEM_FEATURES = (
    "item_total_events",
    "item_views",
    "item_cart_adds",
    "item_transactions",
    "item_unique_users",
    "item_conversion_rate",
    "item_days_since_last_event",
)
RANKER_FEATURES = ("retrieval_score", *USER_FEATURES, *ITEM_FEATURES, "category_id")


def user_features(train: DataFrame) -> DataFrame:
    """Compute each user's event counts and days since their last event, as of the end of ``train``."""
    return train.groupBy("user_id").agg(
        F.count("event").alias("user_total_events"),
        *funnel_counts("user_views", "user_cart_adds", "user_transactions"),
        _days_idle(train).alias("user_days_since_last_event"),
    )


def item_features(train: DataFrame, properties: DataFrame | None = None) -> DataFrame:
    """Compute each item's popularity, conversion rate, recency and category."""
    item_stats = train.groupBy("item_id").agg(
        F.count("event").alias("item_total_events"),
        *funnel_counts("item_views", "item_cart_adds", "item_transactions"),
        F.count_distinct("user_id").alias("item_unique_users"),
        _days_idle(train).alias("item_days_since_last_event"),
    )
    features = item_stats.withColumn(
        "item_conversion_rate", rate_per_view("item_transactions", "item_views")
    )
    return attach_categories(features.select("item_id", *ITEM_FEATURES), properties)


def item_categories(properties: DataFrame, order_by: str = "seq") -> DataFrame:
    """Parse each item's category from its first ``categoryid`` row in file order, even if invalid."""
    category_rows = properties.where("property = 'categoryid' AND itemid IS NOT NULL")
    return first_per_key(category_rows, ["itemid"], [order_by]).select(
        F.col("itemid").alias("item_id"),
        parse_category("property_value").alias("category_id"),
    )


def attach_categories(items: DataFrame, properties: DataFrame | None) -> DataFrame:
    """Add ``category_id``, defaulting to -1 if the item has none or ``properties`` is None."""
    default_category = F.lit(NO_CATEGORY).cast("long")
    if properties is None:
        return items.withColumn("category_id", default_category)
    joined = items.join(item_categories(properties), "item_id", "left")
    return joined.withColumn("category_id", F.coalesce("category_id", default_category))


def join_features(
    candidates: DataFrame, users: DataFrame, items: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Add the SQL ``extra_exprs`` and features (0 if missing) to materialized candidates.

    Items are joined first so that the second and final shuffle is by user. A downstream top-k then
    finds a non-skewed user's rows in one partition and can prune them locally.
    """
    with_items = salted_lookup_join(candidates, items, "item_id", salt="user_id")
    with_users = salted_lookup_join(
        with_items, users, "user_id", salt="item_id", probe=candidates
    )
    feature_exprs = (f"coalesce({name}, 0) AS {name}" for name in RANKER_FEATURES[1:])
    return with_users.selectExpr(*candidates.columns, *extra_exprs, *feature_exprs)


def attach_features(
    candidates: DataFrame, train: DataFrame, properties: DataFrame | None = None
) -> DataFrame:
    """Add features to materialized candidates. Without train events all are 0, even the category."""
    return join_features(
        candidates, user_features(train), item_features(train, properties)
    )


def ranking_dataset(
    candidates: DataFrame,
    train: DataFrame,
    test: DataFrame,
    properties: DataFrame | None = None,
) -> DataFrame:
    """Label candidates from ``test``, with features from ``train`` only to prevent leakage.

    Each user's relevant items are joined along with the user features, which avoids another shuffle
    of the candidates. The activity filter applied during cleaning bounds the size of that array.
    """
    relevant_items = test.groupBy("user_id").agg(
        F.collect_set("item_id").alias("relevant_items")
    )
    users = user_features(train).join(relevant_items, "user_id", "full")
    label_expr = "int(array_contains(relevant_items, item_id) IS TRUE) AS label"
    return join_features(
        candidates, users, item_features(train, properties), label_expr
    )


def item_profiles(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Build the serving catalog: the :func:`item_features` of each distinct candidate item.

    Item features are constant per item in the ranking dataset, so these values equal their means.
    """
    catalog = (
        candidates.select("item_id").distinct().join(items, "item_id", "left").fillna(0)
    )
    feature_exprs = (f"double({name}) AS {name}" for name in ITEM_FEATURES)
    return catalog.selectExpr("item_id", *feature_exprs, "category_id")


def user_purchase_profile(events: DataFrame) -> DataFrame:
    """Compute each user's activity counts and the fraction of their events that are purchases."""
    _, carts, purchases = funnel_counts(
        "user_views", "user_cart_events", "user_buy_events"
    )
    return (
        events.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("event").alias("user_total_events"),
            F.count_distinct("item_id").alias("user_unique_items"),
            carts,
            purchases,
        )
        .withColumn(
            "user_buy_ratio", F.expr("user_buy_events / greatest(user_total_events, 1)")
        )
    )


def item_engagement_rates(events: DataFrame) -> DataFrame:
    """Compute each item's cart adds and purchases per view, rounded to four decimals."""
    rate_numerators = {
        "item_cart_rate": "item_total_carts",
        "item_conversion_rate": "item_total_buys",
    }
    return (
        events.where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            *funnel_counts("item_total_views", "item_total_carts", "item_total_buys"),
            F.count_distinct("user_id").alias("item_unique_users"),
        )
        .withColumns(
            {
                rate_col: round_half_even(
                    rate_per_view(count_col, "item_total_views"), 4
                )
                for rate_col, count_col in rate_numerators.items()
            }
        )
    )


def category_funnel(events: DataFrame, properties: DataFrame | None) -> DataFrame:
    """Compute distinct items and users, funnel counts and conversion rates per category."""
    items = attach_categories(events.select("item_id").distinct(), properties)
    return (
        salted_lookup_join(events, items, "item_id", "inner", salt="user_id")
        .groupBy("category_id")
        .agg(
            F.count_distinct("item_id").alias("item_count"),
            F.count_distinct("user_id").alias("user_count"),
            *funnel_counts("view_count", "cart_count", "transaction_count"),
        )
        .withColumns(
            {
                "cart_rate": rate_per_view("cart_count", "view_count"),
                "conversion_rate": rate_per_view("transaction_count", "view_count"),
            }
        )
    )


def _days_idle(train: DataFrame) -> Column:
    latest_ms = train.select(F.max("timestamp_ms")).scalar()
    return (latest_ms - F.max("timestamp_ms")) / DAY_MS
