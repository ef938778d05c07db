"""Service health during an experiment: latency, server errors and fallbacks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import with_global_index
from shelfrank.core.quantiles import SKETCH_ACCURACY, exact_quantiles
from shelfrank.core.scratch import materialize
from shelfrank.functions.times import (
    tumbling_window_index,
    tumbling_window_start,
    utc_date,
)
from shelfrank.operators.deliveries import deduplicate_records
from shelfrank.operators.experiments import TREATMENT

# Daily service targets.
P95_TARGET_MS = 20
P99_TARGET_MS = 50
RATE_TARGET = 0.001
SLOW_REQUEST_MS = 100
# Thresholds for aborting an experiment, and how long each must be exceeded.
ABORT_P95_MS = 35
ABORT_ERROR_RATE = 0.005
WINDOW_MINUTES = 5
ABORT_WINDOWS = 4
BREAKER_MINUTES = 2

HEALTH_COLUMNS = ("arm", "shown_at", "http_status", "latency_ms", "fallback_used")
_COUNT_EXPRS = (
    "count(*) AS request_count",
    "count_if(http_status BETWEEN 500 AND 599) AS error_count",
    "count_if(fallback_used) AS fallback_count",
)


def guardrail_report(impressions: DataFrame) -> DataFrame:
    """Check each arm's daily latency, error rate and fallback rate against the service targets."""
    requests = deduplicate_records(
        impressions.where("arm IS NOT NULL"), "impression_id", *HEALTH_COLUMNS
    )
    dated_requests = materialize(requests).withColumn(
        "shown_date", utc_date(F.unix_millis("shown_at"))
    )
    return _aggregate_health_metrics(
        dated_requests, ["arm", "shown_date"], {"p95_ms": 0.95, "p99_ms": 0.99}
    ).selectExpr(
        "arm",
        "shown_date",
        "request_count",
        "p95_ms",
        "p99_ms",
        "error_count / request_count AS error_rate",
        "fallback_count / request_count AS fallback_rate",
        f"(p95_ms > {P95_TARGET_MS} OR p99_ms > {P99_TARGET_MS}) IS NOT TRUE AS latency_ok",
        f"error_rate < {RATE_TARGET}D AS errors_ok",
        f"fallback_rate < {RATE_TARGET}D AS fallback_ok",
    )


def window_start() -> Column:
    """Return the start of the tumbling monitoring window that contains ``shown_at``."""
    return tumbling_window_start(
        tumbling_window_index("shown_at", WINDOW_MINUTES), WINDOW_MINUTES
    ).alias("window_start")


def window_health(requests: DataFrame) -> DataFrame:
    """Flag abort threshold breaches per arm and window. ``requests`` must be deduplicated."""
    windowed = requests.withColumn("window_start", window_start())
    return _aggregate_health_metrics(
        windowed, ["arm", "window_start"], {"p95_ms": 0.95}
    ).selectExpr(
        "*",
        f"(p95_ms > {ABORT_P95_MS}) IS TRUE AS latency_breach",
        f"error_count / request_count > {ABORT_ERROR_RATE}D AS error_breach",
    )


def latency_abort_periods(impressions: DataFrame) -> DataFrame:
    """Find periods where treatment p95 latency exceeded the threshold long enough to abort."""
    treatment_requests = impressions.where(
        (F.col("arm") == TREATMENT) & F.col("latency_ms").isNotNull()
    )
    windows = window_health(
        materialize(
            deduplicate_records(treatment_requests, "impression_id", *HEALTH_COLUMNS)
        )
    )
    breaches = windows.where("latency_breach").withColumn(
        "slot", tumbling_window_index("window_start", WINDOW_MINUTES)
    )
    agg_exprs = (
        F.sum("request_count").alias("request_count"),
        F.max("p95_ms").alias("worst_p95_ms"),
    )
    return _aggregate_consecutive_runs(
        breaches, WINDOW_MINUTES, ABORT_WINDOWS, agg_exprs
    )


def circuit_breaker_trips(impressions: DataFrame) -> DataFrame:
    """Find periods where the 5xx rate stayed high long enough to trip the circuit breaker."""
    breaches = (
        deduplicate_records(
            impressions,
            "impression_id",
            tumbling_window_index("shown_at", 1).alias("slot"),
            "http_status",
        )
        .groupBy("slot")
        .agg(*map(F.expr, _COUNT_EXPRS[:2]))
        .where(f"error_count / request_count > {ABORT_ERROR_RATE}D")
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("request_count", "error_count")]
    return _aggregate_consecutive_runs(breaches, 1, BREAKER_MINUTES, agg_exprs).select(
        "period_start",
        tumbling_window_start(
            tumbling_window_index("period_start", 1) + BREAKER_MINUTES, 1
        ).alias("tripped_at"),
        "period_end",
        "request_count",
        "error_count",
    )


def approx_latency_percentiles(impressions: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per arm and serving path."""
    serving_path = F.expr("""CASE WHEN http_status != 200 THEN 'failed'
                WHEN fallback_used THEN 'fallback'
                ELSE 'personalized' END AS serving_path""")
    arm = F.expr("coalesce(arm, 'none') AS arm")
    percentiles = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], SKETCH_ACCURACY)
    return (
        deduplicate_records(
            impressions.where("latency_ms IS NOT NULL"),
            "impression_id",
            arm,
            serving_path,
            "latency_ms",
        )
        .groupBy("arm", "serving_path")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("latency_ms") > SLOW_REQUEST_MS).alias("slow_count"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def _aggregate_health_metrics(
    requests: DataFrame, group_cols: list[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute counts and exact latency quantiles (null without latency data) per group."""
    latencies = exact_quantiles(
        requests, group_cols, "latency_ms", list(quantiles.values())
    )
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(quantiles))
    counts = requests.groupBy(*group_cols).agg(*map(F.expr, _COUNT_EXPRS))
    return counts.join(
        latencies.selectExpr(*group_cols, *quantile_exprs), group_cols, "left"
    )


def _aggregate_consecutive_runs(
    windows: DataFrame,
    window_minutes: int,
    min_length: int,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate each run of at least ``min_length`` consecutive windows.

    Uses gaps and islands: ``slot - position`` is constant within a run.
    """
    indexed, _ = with_global_index(windows, ["slot"], "position")
    return (
        indexed.groupBy(F.expr("slot - position AS run"))
        .agg(
            tumbling_window_start(F.min("slot"), window_minutes).alias("period_start"),
            tumbling_window_start(F.max("slot") + 1, window_minutes).alias(
                "period_end"
            ),
            F.count("*").alias("window_count"),
            *agg_exprs,
        )
        .where(F.col("window_count") >= min_length)
        .drop("run")
    )
