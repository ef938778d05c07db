"""Jobs that profile the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import features, profiling
from shelfrank.plans.shop import ShopTables


def profile_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log: size, sparsity, activity per user and time span."""
    return profiling.log_profile(ShopTables(spark, data_dir).events)


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and items per day and overall, cheaply enough to run routinely."""
    return profiling.approx_log_profile(ShopTables(spark, data_dir).events)


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events by event type, with percentages."""
    return profiling.event_distribution(ShopTables(spark, data_dir).events)


def detect_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users whose activity exceeds the 99.9th percentile."""
    return profiling.detect_crawlers(ShopTables(spark, data_dir).events)


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of user activity with 50 logarithmic bins."""
    return profiling.activity_histogram(ShopTables(spark, data_dir).events)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per UTC date, to detect gaps and spikes."""
    return profiling.daily_volume(ShopTables(spark, data_dir).events)


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's view, add-to-cart and purchase funnel over the training period."""
    shop = ShopTables(spark, data_dir)
    return features.category_funnel(shop.train, shop.properties)
