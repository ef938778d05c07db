"""Jobs that build features, labels and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import features, labels, point_in_time, popularity, sessions
from shelfrank.operators.cleaning import compute_time_cutoff
from shelfrank.operators.profiling import split_sizes
from shelfrank.plans import stages
from shelfrank.plans.shop import ShopTables, resolve_outputs
from shelfrank.settings import CleaningSettings, Outputs
from shelfrank.sources.tables import stage_table, write_report


def build_ranking_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ranking dataset by joining candidates to held-out labels and train-only features."""
    shop = ShopTables(spark, data_dir)
    return stages.build_ranking_dataset(
        shop.table("candidate_pool", spread=True),
        shop.train,
        shop.test,
        shop.properties,
        resolve_outputs(spark, output_dir),
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and recency features for every user in the training set."""
    return features.user_features(ShopTables(spark, data_dir).train)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity, conversion, recency and category features for every training item."""
    shop = ShopTables(spark, data_dir)
    return features.item_features(shop.train, shop.properties)


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one numeric category per item from the property snapshots."""
    return features.item_categories(ShopTables(spark, data_dir).properties)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving catalog with the features of every item in the candidate pool."""
    candidates = ShopTables(spark, data_dir).table("candidate_pool")
    return features.item_profiles(candidates, item_features(spark, data_dir))


def user_purchase_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each user's purchase profile, computed from raw events before the time cutoff."""
    out = resolve_outputs(spark, output_dir)
    profiles = features.user_purchase_profile(
        _filter_before_cutoff(ShopTables(spark, data_dir).events, out)
    )
    return stage_table(profiles, f"{out.tables}/user_purchase_profiles")


def item_engagement_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each item's add-to-cart and conversion rates from raw events before the cutoff."""
    out = resolve_outputs(spark, output_dir)
    rates = features.item_engagement_rates(
        _filter_before_cutoff(ShopTables(spark, data_dir).events, out)
    )
    return stage_table(rates, f"{out.tables}/item_engagement_rates")


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's relevant items in the test period, with the strongest signal for each."""
    return labels.ground_truth(ShopTables(spark, data_dir).test)


def graded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label candidates with a relevance of 0 to 3 from their strongest test-period interaction."""
    shop = ShopTables(spark, data_dir)
    return labels.label_candidates(shop.table("candidate_pool"), shop.truth)


def ranking_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check label balance and group sizes before a ranker is trained."""
    return labels.dataset_stats(graded_labels(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every user with training events or candidates to a segment and an activity band."""
    shop = ShopTables(spark, data_dir)
    return popularity.user_segments(shop.train, shop.table("candidate_pool"))


def head_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalog into head items (the top 20% by activity) and the long tail."""
    return popularity.head_items(ShopTables(spark, data_dir).train)


def session_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's session signals over the 15-minute window ending at their last event."""
    return sessions.session_signals(ShopTables(spark, data_dir).events)


def session_signals_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill session signals as of each historical request, without leaking future events."""
    shop = ShopTables(spark, data_dir)
    return sessions.session_signals_at(shop.table("recommend_requests"), shop.events)


def session_ranking_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add intent signals from each user's last training session to the ranking dataset."""
    return ShopTables(spark, data_dir).session_dataset


def point_in_time_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a ranking dataset with point-in-time features from impressions and user actions."""
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    impression_logs = shop.table("impressions"), shop.table("impression_actions")
    examples = point_in_time.point_in_time_dataset(
        *impression_logs, shop.events, shop.properties
    )
    dataset = stage_table(examples, f"{out.tables}/point_in_time_dataset")
    counts = dataset.selectExpr(
        "count(*) AS row_count", "count_if(relevance > 0) AS positives"
    )
    label_balance = counts.withColumn(
        "positive_rate", F.try_divide("positives", "row_count")
    )
    write_report(label_balance, f"{out.reports}/point_in_time_balance")
    return dataset


def _filter_before_cutoff(events: DataFrame, out: Outputs) -> DataFrame:
    """Return events before the time cutoff, and write a report of the cutoff and split sizes."""
    cutoff = compute_time_cutoff(events, CleaningSettings().train_share)
    split_stats = split_sizes(events, cutoff).selectExpr(
        "*",
        "try_divide(train_events, event_count) AS train_share",
        "try_divide(test_events, event_count) AS test_share",
    )
    write_report(split_stats, f"{out.reports}/raw_time_split")
    return events.where(F.col("timestamp_ms") < F.lit(cutoff))
