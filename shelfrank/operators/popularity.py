"""Item popularity and user activity: the popularity baseline, head items and user segments."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import score_desc_order, top_k, top_n, with_global_index
from shelfrank.functions.events import event_weight
from shelfrank.functions.times import utc_date

# Inclusive upper bounds on a user's training event count for the cold and moderate bands.
ACTIVITY_BANDS = (3, 15)


def popular_items(train: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` items with the highest total event weight."""
    totals = train.groupBy("item_id").agg(
        F.expr("coalesce(sum(event_weight), 0) AS total_weight")
    )
    return top_n(totals, score_desc_order("total_weight"), n)


def top_item_ids(popular: DataFrame, n: int) -> list[int]:
    """Collect the top ``n`` item ids of a popularity list, in rank order."""
    return [row.item_id for row in popular.orderBy("rank").limit(n).collect()]


def trending_items(events: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Return the top ``k`` items for each non-empty rolling window of ``days`` UTC dates.

    Events are pre-aggregated by item and date, so only daily totals are exploded into windows.
    """
    daily_totals = (
        events.dropna(subset=["timestamp_ms", "item_id"])
        .groupBy(utc_date(F.col("timestamp_ms")).alias("date"), "item_id")
        .agg(F.sum(event_weight(default=0.0)).alias("weight"))
    )
    rolling_totals = (
        daily_totals.withColumn("ahead", F.expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(F.date_add("date", "ahead").alias("last_date"), "item_id")
        .agg(F.sum("weight").alias("total_weight"))
    )
    ranked = top_k(rolling_totals, ["last_date"], score_desc_order("total_weight"), k)
    return ranked.select("last_date", "rank", "item_id", "total_weight")


def head_items(train: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Rank all items by event count and flag the top ``fraction`` as head items."""
    counts = train.groupBy("item_id").agg(F.count("*").alias("train_events"))
    ranked, catalog_size = with_global_index(
        counts, score_desc_order("train_events"), "position"
    )
    head_size = int(catalog_size * Fraction(str(fraction)))
    return ranked.selectExpr(
        "item_id",
        "train_events",
        "position + 1 AS item_rank",
        f"position < {head_size} AS is_head",
    )


def user_segments(
    train: DataFrame, extra_users: DataFrame | None = None, cold_max_events: int = 5
) -> DataFrame:
    """Assign each user a segment and activity band based on their training event count.

    Users that appear only in ``extra_users`` are included with zero events.
    """
    user_events = train.selectExpr("user_id", "1 AS events")
    if extra_users is not None:
        user_events = user_events.unionByName(
            extra_users.selectExpr("user_id", "0 AS events")
        )
    event_count = F.sum("events")
    cold_max, moderate_max = ACTIVITY_BANDS
    band = (
        F.when(event_count <= cold_max, "cold")
        .when(event_count <= moderate_max, "moderate")
        .otherwise("power")
    )
    return user_events.groupBy("user_id").agg(
        event_count.alias("train_events"),
        F.when(event_count <= cold_max_events, "cold")
        .otherwise("warm")
        .alias("user_segment"),
        band.alias("activity_band"),
    )
