"""A/B testing of two recommenders: variant assignment, per-arm metrics and significance tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions import significance
from shelfrank.functions.events import CART, PURCHASE
from shelfrank.operators.deliveries import deduplicate_records
from shelfrank.operators.profiling import user_activity

CONTROL = "control"
TREATMENT = "treatment"
ACTION_COUNTS = {"click": "clicks", CART: "carts", PURCHASE: "purchases"}

# Percentage of users assigned to treatment in each rollout phase.
CANARY_PERCENT = 5
FULL_PERCENT = 50
# Abort the experiment when the cart conversion lift and its p-value are both below these limits.
ABORT_LIFT = -0.05
ABORT_P_VALUE = 0.01
# Maximum acceptable relative drop in long-tail exposure.
TAIL_EXPOSURE_CHANGE_LIMIT = -0.10
# Maximum acceptable absolute increase in session bounce rate.
BOUNCE_RATE_INCREASE_LIMIT = 0.005
# Attribution window: how long after an impression an action can be credited to it.
ATTRIBUTION_MINUTES = 15


def variant_bucket(user_id: Column, salt: str) -> Column:
    """Hash the user id and salt to a stable bucket (0-99) that any service can recompute."""
    digest = F.sha2(F.concat(user_id.cast("string"), F.lit(salt)), 256)
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def assign_variants(events: DataFrame, salt: str, max_events: int) -> DataFrame:
    """Assign each non-bot user a bucket and per-phase arms. Canary treatment users stay treated."""

    def assign_arm(treatment_percent: int) -> Column:
        return F.when(F.col("bucket") < treatment_percent, TREATMENT).otherwise(CONTROL)

    return (
        user_activity(events)
        .where(F.col("event_count") <= max_events)
        .select("user_id", variant_bucket(F.col("user_id"), salt).alias("bucket"))
        .withColumns(
            {
                "canary_arm": assign_arm(CANARY_PERCENT),
                "full_arm": assign_arm(FULL_PERCENT),
            }
        )
    )


def impression_outcomes(impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Return clicks, cart adds, purchases and revenue for each successful experiment impression.

    Actions are aggregated per impression first, so the join is one-to-one.
    """
    served_impressions = impressions.where("arm IS NOT NULL AND http_status = 200")
    count_exprs = (
        F.expr(f"count_if(action_type = '{action}') AS {name}")
        for action, name in ACTION_COUNTS.items()
    )
    action_totals = (
        deduplicate_records(
            actions, "action_id", "impression_id", "action_type", "revenue"
        )
        .groupBy("impression_id")
        .agg(
            *count_exprs,
            F.expr(
                f"sum(revenue) FILTER (WHERE action_type = '{PURCHASE}') AS revenue"
            ),
        )
    )
    return (
        deduplicate_records(
            served_impressions, "impression_id", "arm", "user_id", "session_id"
        )
        .join(action_totals, "impression_id", "left")
        .fillna(0, [*ACTION_COUNTS.values(), "revenue"])
    )


def attribute_actions(
    impressions: DataFrame,
    actions: DataFrame,
    window_minutes: int = ATTRIBUTION_MINUTES,
) -> DataFrame:
    """Return actions on one of their impression's ``items`` within the attribution window."""
    output_cols = (
        "action_id",
        "impression_id",
        "user_id",
        "arm",
        "item_id",
        "action_type",
    )
    return (
        salted_lookup_join(
            actions, impressions, "impression_id", "inner", salt="action_id"
        )
        .where(
            f"acted_at BETWEEN shown_at AND shown_at + INTERVAL {window_minutes} MINUTES"
        )
        .withColumn("list_position", F.expr("int(array_position(items, item_id))"))
        .where("list_position > 0")
        .select(*output_cols, "list_position")
    )


def experiment_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute click-through rate, cart rate, conversion rate and order value per arm."""
    count_exprs = {
        "impression_count": "count(*)",
        "session_count": "count(DISTINCT session_id)",
        "click_count": "sum(clicks)",
        "cart_sessions": "count(DISTINCT session_id) FILTER (WHERE carts > 0)",
        "transaction_sessions": "count(DISTINCT session_id) FILTER (WHERE purchases > 0)",
        "converted_users": "count(DISTINCT if(purchases > 0, user_id, NULL))",
    }
    return (
        outcomes.groupBy("arm")
        .agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items()),
            F.expr("sum(revenue) FILTER (WHERE user_id IS NOT NULL) AS revenue"),
        )
        .selectExpr(
            "arm",
            *count_exprs,
            "click_count / impression_count AS click_rate",
            "cart_sessions / impression_count AS cart_rate",
            "try_divide(transaction_sessions, session_count) AS conversion_rate",
            "try_divide(revenue, converted_users) AS order_value",
        )
    )


def experiment_significance(outcomes: DataFrame) -> DataFrame:
    """Test each action type for a difference between arms, with the user as the unit of analysis.

    The chi-square test compares user conversion rates; Student's t compares actions per impression.
    """
    user_means = (
        outcomes.where(
            F.col("user_id").isNotNull() & F.col("arm").isin(CONTROL, TREATMENT)
        )
        .groupBy("arm", "user_id")
        .agg(*(F.avg(name).alias(name) for name in ACTION_COUNTS.values()))
    )
    summaries = (
        F.struct(
            F.lit(action).alias("action_type"),
            significance.arm_summary(name, f"arm = '{CONTROL}'").alias("a"),
            significance.arm_summary(name, f"arm = '{TREATMENT}'").alias("b"),
        )
        for action, name in ACTION_COUNTS.items()
    )
    abort_condition = f"action_type = '{CART}' AND lift < {ABORT_LIFT}D AND p_value < {ABORT_P_VALUE}D"
    return (
        user_means.agg(F.array(*summaries).alias("actions"))
        .select(F.inline("actions"))
        .selectExpr(
            "*",
            "a.units AS control_users",
            "b.units AS treatment_users",
            "try_divide(a.converted, a.units) AS control_rate",
            "try_divide(b.converted, b.units) AS treatment_rate",
            "try_divide(treatment_rate, control_rate) - 1 AS lift",
        )
        .withColumn("chi_square", significance.chi_square("a", "b"))
        .withColumn("p_value", significance.chi_square_p_value("chi_square"))
        .withColumn("t_statistic", significance.t_statistic("a", "b"))
        .withColumn("should_abort", F.expr(f"({abort_condition}) IS TRUE"))
        .drop("a", "b")
    )


def session_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count total sessions, sessions with a cart add, and bounced sessions per arm.

    A bounce is a session with one impression and no click, cart add or purchase.
    """
    return (
        outcomes.where("session_id IS NOT NULL")
        .groupBy("arm", "session_id")
        .agg(
            F.expr("sum(carts) > 0 AS converted"),
            F.expr("count(*) = 1 AND sum(clicks + carts + purchases) = 0 AS bounced"),
        )
        .groupBy("arm")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if("converted").alias("cart_sessions"),
            F.count_if("bounced").alias("bounced_sessions"),
        )
    )


def experiment_power(
    sessions: DataFrame, lift: float = 0.08, alpha: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Check whether each arm has enough sessions to detect ``lift`` over the control cart rate."""
    cart_rate = F.expr("cart_sessions / session_count")
    required_sessions = significance.required_sample_size(
        "control_rate", lift, alpha, power
    )
    return (
        sessions.select(
            "arm",
            "session_count",
            _control_value(sessions, cart_rate).alias("control_rate"),
        )
        .withColumn("sessions_needed", required_sessions)
        .withColumn("is_powered", F.expr("(session_count >= sessions_needed) IS TRUE"))
    )


def bounce_guardrail(sessions: DataFrame) -> DataFrame:
    """Compute each arm's bounce rate and flag increases over control that exceed the limit."""
    bounce_rate = F.expr("bounced_sessions / session_count")
    return sessions.select(
        "arm",
        "session_count",
        "bounced_sessions",
        bounce_rate.alias("bounce_rate"),
        (bounce_rate - _control_value(sessions, bounce_rate)).alias("bounce_rise"),
    ).withColumn(
        "bounce_breach",
        F.expr(f"(bounce_rise > {BOUNCE_RATE_INCREASE_LIMIT}D) IS TRUE"),
    )


def catalog_coverage(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each arm's ``catalog`` coverage, and its long-tail exposure relative to control."""
    recommendations = deduplicate_records(
        impressions.where("arm IS NOT NULL"),
        "impression_id",
        "arm",
        F.col("recommendations.item_id").alias("items"),
    )
    arm_stats = materialize(
        recommendations.select("arm", F.explode_outer("items").alias("item_id"))
        .groupBy("arm", "item_id")
        .agg(F.count("item_id").alias("entries"))
        .join(catalog, "item_id", "left")
        .groupBy("arm")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.count("is_head").alias("items_shown"),
            F.expr(
                "try_divide(sum(if(is_head, 0, entries)), sum(entries)) AS tail_share"
            ),
        )
    )
    catalog_size = catalog.select(F.count("*")).scalar()
    control_share = _control_value(arm_stats, F.col("tail_share"))
    return arm_stats.select(
        "arm",
        "entry_count",
        "items_shown",
        F.try_divide("items_shown", catalog_size).alias("coverage"),
        "tail_share",
        (F.try_divide("tail_share", control_share) - 1).alias("tail_change"),
    ).withColumn(
        "tail_breach", F.expr(f"(tail_change < {TAIL_EXPOSURE_CHANGE_LIMIT}D) IS TRUE")
    )


def _control_value(arm_stats: DataFrame, metric: Column) -> Column:
    return arm_stats.where(F.col("arm") == CONTROL).select(metric).scalar()
