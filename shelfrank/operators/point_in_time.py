"""Point-in-time correct ranking dataset, with features computed as of each impression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.history import with_prior_aggregates
from shelfrank.core.scratch import materialize
from shelfrank.functions.catalog import NO_CATEGORY, parse_category
from shelfrank.functions.events import CART, PURCHASE, VIEW, rate_per_view
from shelfrank.functions.numeric import nested_literal, floor_div
from shelfrank.functions.times import DAY_MS, MINUTE_MS
from shelfrank.operators.cleaning import filter_complete_events, dedup_events
from shelfrank.operators.deliveries import deduplicate_records
from shelfrank.operators.features import ITEM_FEATURES, USER_FEATURES
from shelfrank.session import run_concurrently

# Relevance grade for each type of action on a shown item.
ACTION_GRADES = {"click": 1, CART: 2, PURCHASE: 3}
_FUNNEL_EVENTS = {"views": VIEW, "cart_adds": CART, "transactions": PURCHASE}
_TIME_BUCKET_MS = 60 * MINUTE_MS


def point_in_time_dataset(
    impressions: DataFrame, actions: DataFrame, events: DataFrame, properties: DataFrame
) -> DataFrame:
    """Build one row per item served to a known user, labeled with its highest action grade.

    To prevent leakage, features use only complete, deduplicated events strictly before
    ``shown_at`` (bots included), and the category comes from the latest snapshot before it.
    """
    history = dedup_events(filter_complete_events(events)).withColumnRenamed(
        "timestamp_ms", "time"
    )
    graded_lists, history = run_concurrently(
        events.sparkSession,
        lambda: materialize(_build_graded_lists(impressions, actions)),
        lambda: materialize(history.select("user_id", "item_id", "time", "event")),
    )
    shown_items = _explode_shown_items(
        materialize(_with_user_totals(graded_lists, history))
    )
    enriched = _with_item_totals(shown_items, history, properties)
    derived_features = {
        "user_days_since_last_event": _days_since("user_last_ms"),
        "item_days_since_last_event": _days_since("item_last_ms"),
        "item_conversion_rate": rate_per_view("item_transactions", "item_views"),
        "category_id": F.coalesce("snapshot.category_id", F.lit(NO_CATEGORY)),
    }
    base_cols = (
        "impression_id",
        "list_position",
        "user_id",
        "item_id",
        "shown_at",
        "relevance",
    )
    feature_cols = (*USER_FEATURES, *ITEM_FEATURES, "category_id")
    return enriched.withColumns(derived_features).select(*base_cols, *feature_cols)


def _build_graded_lists(impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each impression's ``items`` and a ``grades`` map for the items with an action.

    ``time`` is ``shown_at`` rounded up to a whole epoch millisecond.
    """
    served = impressions.where("http_status = 200 AND user_id IS NOT NULL")
    item_ids = F.col("recommendations.item_id").alias("items")
    lists = deduplicate_records(
        served, "impression_id", "user_id", "shown_at", item_ids
    )
    grade = F.try_element_at(
        nested_literal(ACTION_GRADES, "MAP<STRING, INT>"), F.col("action_type")
    )
    grouped_actions = actions.groupBy(
        F.col("impression_id").alias("reacted_to"), "item_id"
    )
    grades = grouped_actions.agg(F.max(grade).alias("relevance"))
    entry = F.when(F.isnotnull("item_id"), F.struct("item_id", "relevance"))
    join_condition = F.expr(
        "impression_id = reacted_to AND array_contains(items, item_id)"
    )
    return (
        lists.join(grades, join_condition, "left")
        .groupBy(lists.columns)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("grades"))
        .withColumn("time", -floor_div(-F.unix_micros("shown_at"), 1000))
    )


def _explode_shown_items(graded_lists: DataFrame) -> DataFrame:
    exploded = graded_lists.select("*", F.posexplode("items").alias("place", "item_id"))
    relevance = F.expr("coalesce(try_element_at(grades, item_id), 0)")
    labeled = exploded.withColumns(
        {"list_position": F.expr("place + 1"), "relevance": relevance}
    )
    return labeled.dropna(subset="item_id").drop("items", "grades", "place")


def _count_increments(prefix: str) -> dict[str, Column]:
    """Return the per-event increment for each user or item count column."""
    conditions = {
        name: F.col("event") == event for name, event in _FUNNEL_EVENTS.items()
    }
    conditions["total_events"] = F.col("event").isNotNull()
    return {
        f"{prefix}_{name}": condition.cast("long")
        for name, condition in conditions.items()
    }


def _with_user_totals(graded_lists: DataFrame, history: DataFrame) -> DataFrame:
    increments = _count_increments("user")
    updates = history.withColumns(increments | {"user_last_ms": F.col("time")})
    return with_prior_aggregates(
        graded_lists,
        updates,
        "user_id",
        [*increments],
        ["user_last_ms"],
        _TIME_BUCKET_MS,
    )


def _with_item_totals(
    shown_items: DataFrame, history: DataFrame, properties: DataFrame
) -> DataFrame:
    """Add point-in-time item aggregates and the latest category snapshot.

    The distinct user count is computed as a sum by counting only each user's first event per item.
    """
    increments = _count_increments("item")
    first_interactions = history.groupBy("item_id", "user_id").agg(
        F.min("time").alias("time"), F.lit(1).alias("item_unique_users")
    )
    sort_keys = (F.col("timestamp_ms"), F.bitwise_not("seq").alias("precedence"))
    snapshot = F.struct(
        *sort_keys, parse_category("property_value").alias("category_id")
    )
    snapshots = properties.where(
        "property = 'categoryid' AND timestamp_ms IS NOT NULL"
    ).select(
        F.col("itemid").alias("item_id"),
        F.col("timestamp_ms").alias("time"),
        snapshot.alias("snapshot"),
    )
    updates = history.withColumns(increments | {"item_last_ms": F.col("time")})
    for extra_updates in (first_interactions, snapshots):
        updates = updates.unionByName(extra_updates, allowMissingColumns=True)
    sum_cols = [*increments, "item_unique_users"]
    max_cols = ["item_last_ms", "snapshot"]
    return with_prior_aggregates(
        shown_items,
        updates,
        "item_id",
        sum_cols,
        max_cols,
        _TIME_BUCKET_MS,
        probe=history,
    )


def _days_since(last_ms_col: str) -> Column:
    elapsed_micros = (
        f"unix_micros(shown_at) - CAST({last_ms_col} AS DECIMAL(20)) * 1000"
    )
    return F.expr(f"coalesce(double({elapsed_micros}) / {DAY_MS * 1000}, 0)")
