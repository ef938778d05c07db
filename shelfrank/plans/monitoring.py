"""Jobs that monitor score drift, feature drift and serving guardrails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.operators import drift, guardrails
from shelfrank.operators.features import RANKER_FEATURES
from shelfrank.plans import stages
from shelfrank.plans.shop import ShopTables, resolve_outputs


def score_drift_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether the stored ranker's scores drift between earlier and later test users."""
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    candidates = shop.table("candidate_pool")
    return stages.score_drift_check(
        shop.scored, candidates, shop.test, out, drift.BUCKETS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which features drift between earlier and later test users, to explain score drift."""
    shop = ShopTables(spark, data_dir)
    candidates = shop.table("candidate_pool")
    windows = drift.drift_windows(shop.dataset, shop.test, RANKER_FEATURES, candidates)
    return drift.drift_report(windows, RANKER_FEATURES)


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in served scores, using the first week as the baseline."""
    return drift.weekly_drift(ShopTables(spark, data_dir).table("impressions"))


def approx_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-bucket drift of the experiment's scores from the pre-experiment baseline."""
    impressions = ShopTables(spark, data_dir).table("impressions")
    scores = drift.served_scores(impressions, F.isnull("arm").alias("is_baseline"))
    return drift.approx_bucket_drift(materialize(scores))


def guardrail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each arm's daily latency, error rate and fallback rate against the SLOs."""
    return guardrails.guardrail_report(ShopTables(spark, data_dir).table("impressions"))


def latency_abort_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the treatment's p95 latency exceeded 35 ms for more than 15 minutes."""
    return guardrails.latency_abort_periods(
        ShopTables(spark, data_dir).table("impressions")
    )


def circuit_breaker_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuit breaker trips: a server error rate above 0.5% for two consecutive minutes."""
    return guardrails.circuit_breaker_trips(
        ShopTables(spark, data_dir).table("impressions")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each serving path over the whole impression log."""
    return guardrails.approx_latency_percentiles(
        ShopTables(spark, data_dir).table("impressions")
    )
