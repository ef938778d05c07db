"""An experiment's ramp-up and rollback decisions, replayed as of the end of each day.

Each user, conversion and latency breach is assigned to the date on which it became known.
Cumulative sums over those dates give each day's metrics without rescanning the logs per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions import significance
from shelfrank.functions.events import CART
from shelfrank.functions.times import MINUTE_MS, utc_date
from shelfrank.operators import guardrails
from shelfrank.operators.deliveries import deduplicate_records
from shelfrank.operators.experiments import (
    ABORT_LIFT,
    ABORT_P_VALUE,
    CONTROL,
    TREATMENT,
)

# From the decision day on, the treatment ships if cart conversion meets both thresholds below.
DECISION_DAY = 14
SHIP_LIFT = 0.08
SHIP_P_VALUE = 0.05

_ARMS = (CONTROL, TREATMENT)
_HEALTH_METRICS = ("p95_ms", "error_rate")
_ABORT_FLAGS = ("conversion_abort", "latency_abort", "error_abort")


def rollout_decisions(impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Return metrics, abort flags and a ``decision`` per UTC date with traffic in either arm.

    User counts, lift and p-value are cumulative. Day one ramps up if the treatment meets the p95
    latency target, and otherwise holds. The experiment then continues until the decision day, and
    either ships or keeps control. An abort applies to all later dates.
    """
    arm_impressions = impressions.where(F.col("arm").isin(*_ARMS))
    health_by_date = guardrails.guardrail_report(arm_impressions).groupBy(
        F.col("shown_date").alias("decision_date")
    )
    treatment_exprs = (
        f"max(if(arm = '{TREATMENT}', {name}, NULL)) AS {name}"
        for name in _HEALTH_METRICS
    )
    daily_metrics = (
        health_by_date.agg(
            F.lit(True).alias("has_traffic"), *map(F.expr, treatment_exprs)
        )
        .join(_daily_new_user_counts(arm_impressions, actions), "decision_date", "full")
        .join(_latency_abort_dates(arm_impressions), "decision_date", "left")
    )
    # A single-partition window is safe: there is one row per day, regardless of log size.
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("decision_date")
    arm_totals = {
        arm: F.struct(
            *(
                F.sum(f"{arm}_{name}").over(cumulative_window).alias(name)
                for name in ("units", "converted")
            )
        )
        for arm in _ARMS
    }
    control_rate, treatment_rate = (
        f"try_divide({arm}.converted, {arm}.units)" for arm in _ARMS
    )
    flagged = (
        daily_metrics.withColumns(arm_totals)
        .where("has_traffic")
        .withColumn("chi_square", significance.chi_square(*_ARMS))
        .select(
            "decision_date",
            (
                F.datediff(
                    "decision_date", F.min("decision_date").over(cumulative_window)
                )
                + 1
            ).alias("day_no"),
            *(F.zeroifnull(f"{arm}.units").alias(f"{arm}_users") for arm in _ARMS),
            F.expr(f"try_divide({treatment_rate}, {control_rate}) - 1 AS lift"),
            significance.chi_square_p_value("chi_square").alias("p_value"),
            *_HEALTH_METRICS,
            "is_slow",
        )
        .selectExpr(
            "* EXCEPT (is_slow)",
            f"(lift < {ABORT_LIFT}D AND p_value < {ABORT_P_VALUE}D) IS TRUE AS conversion_abort",
            "is_slow IS TRUE AS latency_abort",
            f"(error_rate > {guardrails.ABORT_ERROR_RATE}D) IS TRUE AS error_abort",
        )
    )
    return flagged.withColumn(
        "decision", _decision(F.max(F.greatest(*_ABORT_FLAGS)).over(cumulative_window))
    )


def _decision(is_aborted: Column) -> Column:
    day = F.col("day_no")
    return (
        F.when(is_aborted, "abort")
        .when((day == 1) & (F.col("p95_ms") < guardrails.P95_TARGET_MS), "ramp")
        .when(day == 1, "hold")
        .when(day < DECISION_DAY, "continue")
        .when((F.col("lift") >= SHIP_LIFT) & (F.col("p_value") < SHIP_P_VALUE), "ship")
        .otherwise("keep_control")
    )


def _daily_new_user_counts(impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Count newly exposed and newly converted users per date and arm.

    To handle clock skew, a conversion is dated by the later of the cart add and its impression.
    """
    cart_adds = actions.where(f"action_type = '{CART}' AND acted_at IS NOT NULL")
    first_cart_adds = cart_adds.groupBy("impression_id").agg(
        F.min("acted_at").alias("acted_at")
    )
    served = impressions.where("http_status = 200 AND user_id IS NOT NULL")
    converted_at = "if(acted_at IS NULL, NULL, greatest(shown_at, acted_at))"
    milestones = (
        deduplicate_records(served, "impression_id", "arm", "user_id", "shown_at")
        .join(first_cart_adds, "impression_id", "left")
        .groupBy("arm", "user_id")
        .agg(
            F.expr(
                f"map('units', min(shown_at), 'converted', min({converted_at})) AS firsts"
            )
        )
        .select("arm", F.explode("firsts").alias("milestone", "known_at"))
        .dropna()
    )
    count_exprs = (
        F.expr(f"count_if(arm = '{arm}' AND milestone = '{name}') AS {arm}_{name}")
        for arm in _ARMS
        for name in ("units", "converted")
    )
    decision_date = utc_date(F.unix_millis("known_at")).alias("decision_date")
    return milestones.groupBy(decision_date).agg(*count_exprs)


def _latency_abort_dates(impressions: DataFrame) -> DataFrame:
    """Return the dates of each latency breach, from reaching the abort duration to its end."""
    abort_duration_ms = guardrails.ABORT_WINDOWS * guardrails.WINDOW_MINUTES * MINUTE_MS
    first_date = utc_date(F.unix_millis("period_start") + abort_duration_ms - 1)
    dates = F.explode(F.sequence(first_date, utc_date(F.unix_millis("period_end") - 1)))
    periods = guardrails.latency_abort_periods(impressions)
    return periods.select(
        dates.alias("decision_date"), F.lit(True).alias("is_slow")
    ).distinct()
