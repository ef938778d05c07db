"""Short-term session features, computed over a trailing window ending at a user's latest event.

Sessions are not gap-based: with a 15-minute window, events at minutes 0, 10 and 20 yield a
session containing only the last two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.core.skew import lookup_join, salted_lookup_join
from shelfrank.functions.events import funnel_counts
from shelfrank.functions.numeric import floor_div
from shelfrank.functions.times import MINUTE_MS
from shelfrank.operators.deliveries import deduplicate_records

SESSION_MINUTES = 15
# Added to a session's view count to avoid division by zero in the cart ratio.
VIEW_SMOOTHING = 0.00001
_WINDOWS_PER_PERIOD = 8
_SIGNAL_EXPRS = {
    "session_event_count": "events",
    "session_cart_count": "carts",
    "session_view_cart_ratio": f"carts / (views + {VIEW_SMOOTHING}D)",
    "session_dwell_seconds": "span_ms / 1000",
}
SESSION_FEATURES = tuple(_SIGNAL_EXPRS)


def signal_columns() -> list[Column]:
    """Derive the session features from ``events``, ``views``, ``carts`` and ``span_ms``."""
    return [
        F.expr(f"coalesce({expr}, 0D) AS {name}")
        for name, expr in _SIGNAL_EXPRS.items()
    ]


def session_signals(events: DataFrame, minutes: int = SESSION_MINUTES) -> DataFrame:
    """Compute session features as of each user's latest event; zeros if all timestamps are null."""
    events = events.where("user_id IS NOT NULL")
    latest_timestamps = events.groupBy("user_id").agg(
        F.max("timestamp_ms").alias("latest_ms")
    )
    in_session = (
        f"latest_ms IS NULL OR timestamp_ms >= latest_ms - {minutes * MINUTE_MS}"
    )
    return (
        salted_lookup_join(events, latest_timestamps, "user_id", "inner", salt="seq")
        .where(in_session)
        .withColumn("event", F.expr("if(timestamp_ms IS NULL, NULL, event)"))
        .groupBy("user_id")
        .agg(
            F.count("timestamp_ms").alias("events"),
            *funnel_counts("views", "carts", "purchases"),
            F.expr("max(timestamp_ms) - min(timestamp_ms) AS span_ms"),
        )
        .select("user_id", *signal_columns())
    )


def attach_session_signals(
    candidates: DataFrame, events: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Join each user's latest session features to their candidates; zeros if they have no events.

    ``probe`` is a cheaper DataFrame with the same users, used to detect hot keys.
    """
    session_features = session_signals(events)
    joined = salted_lookup_join(
        candidates, session_features, "user_id", salt="item_id", probe=probe
    )
    return joined.fillna(0.0, SESSION_FEATURES)


def session_signals_at(
    requests: DataFrame, events: DataFrame, minutes: int = SESSION_MINUTES
) -> DataFrame:
    """Compute the session features of each request's user as of ``requested_at``.

    To avoid joining every request to all of its user's events, both are unioned into one timeline,
    which is partitioned into periods of a few hours and scanned once. A request gets the session
    of the latest event at or before it in its period, or else the final session of the user's
    previous active period.
    """
    window_ms = minutes * MINUTE_MS
    unique_requests = deduplicate_records(
        requests.where("user_id IS NOT NULL"),
        "request_id",
        "user_id",
        F.unix_millis("requested_at").alias("timestamp_ms"),
    )
    timestamped_events = events.where("timestamp_ms IS NOT NULL")
    request_users = requests.select("user_id").distinct()
    history = salted_lookup_join(
        timestamped_events, request_users, "user_id", "left_semi", salt="seq"
    )
    timeline = (
        history.selectExpr("user_id", "timestamp_ms", "event", "false AS asked")
        .union(unique_requests.selectExpr("user_id", "timestamp_ms", "NULL", "true"))
        .groupBy("user_id", "timestamp_ms")
        .agg(
            F.expr("count_if(NOT asked) AS events"),
            *funnel_counts("views", "carts", "purchases"),
            F.max("asked").alias("asked"),
        )
    )
    snapshots = materialize(
        _sessions_within_periods(timeline, window_ms).where("asked OR closes")
    )
    prior_periods = Window.partitionBy("user_id").orderBy("period")
    prior_periods = prior_periods.rowsBetween(Window.unboundedPreceding, -1)
    previous_sessions = snapshots.where("closes").select(
        "user_id",
        "period",
        F.last("session", ignorenulls=True).over(prior_periods).alias("carried"),
    )
    request_sessions = (
        snapshots.where("asked")
        .join(previous_sessions, ["user_id", "period"])
        .selectExpr("user_id", "timestamp_ms", "coalesce(session, carried) AS session")
    )
    return (
        lookup_join(unique_requests, request_sessions, ["user_id", "timestamp_ms"])
        .select("request_id", "user_id", "session.*")
        .select("request_id", "user_id", *signal_columns())
    )


def _sessions_within_periods(timeline: DataFrame, window_ms: int) -> DataFrame:
    """Compute the ``session`` at each event and forward-fill it within the same period.

    The timeline has at most one row per user and millisecond, which bounds the partition size.
    Each period also includes the last ``window_ms`` of the previous one, so its first sessions are
    complete. Session counts are differences of running totals, so dense bursts take linear time.
    """
    period_ms = window_ms * _WINDOWS_PER_PERIOD
    timestamp = F.col("timestamp_ms")
    period_window = Window.partitionBy("user_id", "period").orderBy("timestamp_ms")
    cumulative_window = period_window.rowsBetween(Window.unboundedPreceding, 0)
    expired_window = period_window.rangeBetween(
        Window.unboundedPreceding, -window_ms - 1
    )
    descending_window = Window.partitionBy("user_id", "period").orderBy(
        F.desc("timestamp_ms")
    )
    unexpired_window = descending_window.rangeBetween(
        Window.unboundedPreceding, window_ms
    )
    session = F.struct(
        *(
            (
                F.sum(name).over(cumulative_window)
                - F.zeroifnull(F.sum(name).over(expired_window))
            ).alias(name)
            for name in ("events", "views", "carts")
        ),
        (timestamp - F.col("began_ms")).alias("span_ms"),
    )
    overlapping_periods = F.sequence(
        "home", floor_div(timestamp + window_ms, period_ms)
    )
    return (
        timeline.withColumn("home", floor_div(timestamp, period_ms))
        .withColumn("period", F.explode(overlapping_periods))
        .withColumn(
            "began_ms",
            F.min(F.when(F.col("events") > 0, timestamp)).over(unexpired_window),
        )
        .withColumn("session", F.when(F.col("events") > 0, session))
        .where("period = home")
        .select(
            "user_id",
            "period",
            "timestamp_ms",
            "asked",
            F.last("session", ignorenulls=True)
            .over(cumulative_window)
            .alias("session"),
            F.lead("timestamp_ms").over(period_window).isNull().alias("closes"),
        )
    )
