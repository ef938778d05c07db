"""Streaming monitors over the impression log. Late data updates the metrics for its event time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core import files
from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions import stability
from shelfrank.functions.times import MINUTE_MS, utc_date
from shelfrank.operators import guardrails
from shelfrank.operators.drift import HISTOGRAM, Baseline
from shelfrank.sources.journal import TimePartitionedLog
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.streaming.runner import StreamJob

_WINDOWS_SCHEMA = (
    "arm STRING, window_start TIMESTAMP, request_count BIGINT, error_count BIGINT, "
    "fallback_count BIGINT, p95_ms DOUBLE, latency_breach BOOLEAN, error_breach BOOLEAN"
)
_DAILY_DRIFT_SCHEMA = f"shown_date DATE, target {HISTOGRAM}, score_count BIGINT, psi DOUBLE, status STRING"


def guardrail_windows(impressions: DataFrame, output_dir: str) -> StreamJob:
    """Maintain latency and error metrics per arm and window, flagging abort threshold breaches.

    Exact quantiles can't be updated incrementally, so each batch recomputes only its affected
    windows from the impression log.
    """
    window_ms = guardrails.WINDOW_MINUTES * MINUTE_MS
    experiment_df = impressions.where("arm IS NOT NULL")
    requests = experiment_df.select("impression_id", *guardrails.HEALTH_COLUMNS)
    impression_log = _open_impression_log(requests, output_dir)
    keys = ["arm", "window_start"]
    windows_table = KeyedTable(
        impressions.sparkSession, f"{output_dir}/windows", _WINDOWS_SCHEMA, keys
    )

    def add_window_key(df: DataFrame) -> DataFrame:
        window_key = F.concat_ws(" ", F.unix_seconds("window_start"), "arm")
        return df.select("*", guardrails.window_start()).withColumn(
            "window_key", window_key
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = impression_log.append(batch_df, batch_id)
        affected_keys = add_window_key(new_df).select("window_key").distinct()
        candidates_df = add_window_key(
            impression_log.read(impression_log.spans_of(new_df, window_ms, window_ms))
        )
        affected_df = salted_lookup_join(
            candidates_df,
            affected_keys,
            "window_key",
            "left_semi",
            salt="impression_id",
        )
        windows_table.upsert(
            guardrails.window_health(affected_df.drop("window_key")), batch_id
        )

    return StreamJob(requests, output_dir, process_batch, windows_table.read)


def load_or_compute_baseline(
    spark: SparkSession, output_dir: str, compute: Callable[[], Baseline]
) -> Baseline:
    """Load the baseline, or compute and persist it, so a resumed stream uses the same buckets."""
    path = f"{output_dir}/baseline.json"
    baseline_dict = files.read_json(spark, path)
    if baseline_dict is None:
        baseline_dict = asdict(compute())
        files.write_json(spark, path, baseline_dict)
    return Baseline(**baseline_dict)


def score_drift(
    impressions: DataFrame, baseline: Baseline, output_dir: str
) -> StreamJob:
    """Maintain the PSI and drift status per UTC date by merging each batch into daily histograms."""
    impression_scores = impressions.selectExpr(
        "impression_id", "shown_at", "recommendations.score AS scores"
    )
    impression_log = _open_impression_log(impression_scores, output_dir)
    drift_table = KeyedTable(
        impressions.sparkSession,
        f"{output_dir}/days",
        _DAILY_DRIFT_SCHEMA,
        ["shown_date"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = impression_log.append(batch_df, batch_id).select(
            utc_date(F.unix_millis("shown_at")).alias("shown_date"),
            F.explode("scores").alias("score"),
        )
        new_histograms = baseline.histograms(scores.dropna(), "shown_date").withColumn(
            "is_new", F.lit(True)
        )
        merged_histograms = (
            new_histograms.union(
                drift_table.read(before=batch_id).selectExpr(
                    "shown_date", "target", "false"
                )
            )
            .groupBy("shown_date")
            .agg(
                stability.merged("target", len(baseline.counts)).alias("target"),
                F.max("is_new").alias("changed"),
            )
        )
        drift_table.upsert(
            baseline.compare(merged_histograms.where("changed").drop("changed")),
            batch_id,
        )

    return StreamJob(
        impression_scores,
        output_dir,
        process_batch,
        lambda: drift_table.read().drop("target"),
    )


def _open_impression_log(impressions: DataFrame, output_dir: str) -> TimePartitionedLog:
    return TimePartitionedLog(
        impressions.sparkSession,
        f"{output_dir}/impressions",
        impressions.schema.toDDL(),
        keys=["impression_id"],
        time_ms="unix_millis(shown_at)",
    )
