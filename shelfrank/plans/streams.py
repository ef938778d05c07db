"""Streaming jobs that process all available input and return the output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
Each micro-batch reads up to ``batch_files`` files, oldest first. By default, micro-batches are
limited by size in bytes instead.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.scratch import materialize
from shelfrank.operators import serving
from shelfrank.operators.cleaning import normalize_events
from shelfrank.operators.drift import Baseline, served_scores
from shelfrank.plans.serving_store import StoreWatcher
from shelfrank.plans.shop import ShopTables, resolve_outputs
from shelfrank.streaming import (
    attribution,
    events,
    monitoring,
    requests,
    sessions,
    visits,
)
from shelfrank.streaming.runner import read_stream


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Validate, weight and deduplicate clickstream events into an append-only table."""
    clickstream = normalize_events(
        read_stream(spark, data_dir, "shop_events", batch_files)
    )
    cleaned = events.ingest_events(
        clickstream, _folder(spark, output_dir, "ingest")
    ).catch_up()
    return cleaned.drop("timestamp_ms", "transactionid")


def stream_item_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Incrementally update per-item popularity and conversion counters in a feature table."""
    clickstream = normalize_events(
        read_stream(spark, data_dir, "shop_events", batch_files)
    )
    return events.item_counters(
        clickstream, _folder(spark, output_dir, "counters")
    ).catch_up()


def stream_session_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
    watermark_minutes: int | None = None,
) -> DataFrame:
    """Incrementally update each user's 15-minute session features.

    If a watermark is set, events behind it are dropped and the state of idle users is evicted.
    """
    clickstream = normalize_events(
        read_stream(spark, data_dir, "shop_events", batch_files)
    )
    path = _folder(spark, output_dir, "sessions")
    return sessions.session_signals(
        clickstream, path, watermark_minutes=watermark_minutes
    ).catch_up()


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Sessionize the clickstream into visits, archive idle ones and merge in late events."""
    clickstream = normalize_events(
        read_stream(spark, data_dir, "shop_events", batch_files)
    )
    return visits.visits(clickstream, _folder(spark, output_dir, "visits")).catch_up()


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Serve each streamed request once from precomputed lists, falling back to popular items."""
    store = ShopTables(spark, data_dir).store
    path = f"{resolve_outputs(spark, output_dir).models}/precomputed_lists"
    replace(
        store, lists=store.personal_lists(), candidates=None, ranker_nodes=None
    ).save(path)
    job = requests.recommendations(
        read_stream(spark, data_dir, "recommend_requests", batch_files),
        StoreWatcher(spark, path).latest,
        _folder(spark, output_dir, "recommendations"),
    )
    return serving.flatten_responses(job.catch_up()).select(
        *serving.BRIEF_RESPONSE_COLUMNS
    )


def stream_guardrails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Check each arm's latency and errors against the abort thresholds in five-minute windows."""
    impressions = read_stream(spark, data_dir, "impressions", batch_files)
    return monitoring.guardrail_windows(
        impressions, _folder(spark, output_dir, "guardrails")
    ).catch_up()


def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Compare each day's served scores in the experiment with a non-experiment baseline."""

    def compute_baseline() -> Baseline:
        impressions = (
            ShopTables(spark, data_dir).table("impressions").where("arm IS NULL")
        )
        return Baseline.of(materialize(served_scores(impressions)))

    path = _folder(spark, output_dir, "score_drift")
    baseline = monitoring.load_or_compute_baseline(spark, path, compute_baseline)
    experiment_stream = read_stream(spark, data_dir, "impressions", batch_files).where(
        "arm IS NOT NULL"
    )
    return monitoring.score_drift(experiment_stream, baseline, path).catch_up()


def stream_attribute_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Attribute clicks, cart adds and purchases to the recommendation that led to them."""
    job = attribution.attributed_actions(
        read_stream(spark, data_dir, "impressions", batch_files),
        read_stream(spark, data_dir, "impression_actions", batch_files),
        _folder(spark, output_dir, "attribution"),
    )
    return job.catch_up()


def _folder(spark: SparkSession, output_dir: str | None, stream: str) -> str:
    return f"{resolve_outputs(spark, output_dir).tables}/stream_{stream}"
