"""Tests that check reports on small synthetic datasets against hand-computed values."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfrank.core.history import compute_prior_aggregates, with_prior_aggregates
from shelfrank.functions.times import DAY_MS, MINUTE_MS
from shelfrank.operators import experiments, guardrails, popularity, sessions
from tests.comparison import get_executed_plan, to_sorted_tuples

EVENTS_SCHEMA = "user_id BIGINT, item_id BIGINT, timestamp_ms BIGINT, event STRING"


def events(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, EVENTS_SCHEMA).withColumn(
        "seq", F.monotonically_increasing_id()
    )


def create_impressions_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "minute INT, http_status INT, latency_ms DOUBLE"
    ).selectExpr(
        "*",
        "bigint(minute) AS impression_id",
        "'treatment' AS arm",
        "timestamp_seconds(60 * minute) AS shown_at",
        "false AS fallback_used",
    )


def minutes(name: str):
    return F.unix_seconds(name) / 60


def test_experiment_significance_for_add_to_cart_rate(spark):
    carts_by_arm = {"control": (1, 0, 0, 0), "treatment": (1, 1, 1, 0)}
    rows = [
        (arm, user_id, 0, n, 0)
        for arm in carts_by_arm
        for user_id, n in enumerate(carts_by_arm[arm])
    ]
    outcomes_df = spark.createDataFrame(
        rows, ["arm", "user_id", "clicks", "carts", "purchases"]
    )
    result = (
        experiments.experiment_significance(outcomes_df)
        .where("action_type = 'addtocart'")
        .first()
    )
    # The means differ by 0.5. Both variances are 1/4, so the standard error is sqrt(1/8).
    assert (result.lift, result.chi_square, result.t_statistic) == pytest.approx(
        (2, 2, math.sqrt(2))
    )
    assert (
        result.p_value == pytest.approx(0.157299, abs=1e-6) and not result.should_abort
    )


def test_experiment_power_and_bounce_guardrail(spark):
    rows = [("control", 1000, 100, 400), ("treatment", 25_000, 0, 10_150)]
    arms_df = spark.createDataFrame(
        rows, "arm session_count cart_sessions bounced_sessions".split()
    )
    # Sample size for a lift from 10% to 20%: (1.96 * sqrt(2 * .15 * .85) + 0.8416 * sqrt(.09 + .16))^2 / .1^2 = 198.96.
    assert set(
        to_sorted_tuples(
            experiments.experiment_power(arms_df, lift=1.0), "sessions_needed"
        )
    ) == {(199,)}
    powered_by_arm = to_sorted_tuples(
        experiments.experiment_power(arms_df), "arm", "is_powered"
    )
    assert powered_by_arm == [("control", False), ("treatment", True)]
    assert to_sorted_tuples(
        experiments.bounce_guardrail(arms_df), "bounce_rise", "bounce_breach"
    ) == [
        (0, False),
        (pytest.approx(0.006), True),
    ]


def test_latency_abort_requires_four_consecutive_slow_windows(spark):
    latencies = {0: 40, 5: 40, 10: 40, 15: 35, 20: 36, 25: 90, 30: 36, 39: 36, 45: 99}
    impressions_df = create_impressions_df(
        spark, [(minute, 200, float(ms)) for minute, ms in latencies.items()]
    )
    periods_df = guardrails.latency_abort_periods(impressions_df)
    bounds = minutes("period_start"), minutes("period_end")
    assert to_sorted_tuples(periods_df, *bounds, "window_count", "worst_p95_ms") == [
        (20, 40, 4, 90)
    ]


def test_circuit_breaker_trips_after_two_consecutive_failing_minutes(spark):
    statuses = {0: 500, 1: 404, 2: 503, 3: 500, 4: 599, 6: 500}
    impressions_df = create_impressions_df(
        spark, [(minute, status, 1.0) for minute, status in statuses.items()]
    )
    trips_df = guardrails.circuit_breaker_trips(impressions_df)
    time_cols = map(minutes, ("period_start", "tripped_at", "period_end"))
    assert to_sorted_tuples(trips_df, *time_cols, "error_count") == [(2, 4, 5, 3)]


def test_trending_items_count_purchases_within_rolling_window(spark):
    events_df = events(
        spark, [(1, 7, 0, "transaction"), (1, 8, 5, "view"), (2, 8, DAY_MS, "view")]
    )
    assert to_sorted_tuples(popularity.trending_items(events_df, days=2, k=1)) == [
        (date(1970, 1, 1), 1, 7, 3),
        (date(1970, 1, 2), 1, 7, 3),
        (date(1970, 1, 3), 1, 8, 1),
    ]


def test_attach_session_signals_uses_latest_session_or_defaults_to_zero(spark):
    events_by_minute = {0: "view", 10: "view", 20: "addtocart"}
    events_df = events(
        spark,
        [
            (1, 5, minute * MINUTE_MS, event)
            for minute, event in events_by_minute.items()
        ],
    )
    candidates_df = spark.createDataFrame([(1, 9), (2, 9)], ["user_id", "item_id"])
    assert to_sorted_tuples(
        sessions.attach_session_signals(candidates_df, events_df)
    ) == [
        (1, 9, 2, 1, pytest.approx(1 / 1.00001), 600),
        (2, 9, 0, 0, 0, 0),
    ]


def test_prior_aggregates_use_strictly_earlier_rows_across_periods(spark):
    rows = [(1, -3, 1, 5), (1, 10, 2, 9), (1, 10, 4, 7)]
    history_df = spark.createDataFrame(rows, ["key", "time", "n", "top"])
    as_of_df = spark.createDataFrame(
        [(1, -3), (1, 10), (1, 11), (1, 95), (2, 95)], ["key", "time"]
    )
    assert to_sorted_tuples(
        compute_prior_aggregates(as_of_df, history_df, "key", ["n"], ["top"], period=10)
    ) == [
        (1, -3, 0, None),
        (1, 10, 1, 5),
        (1, 11, 7, 9),
        (1, 95, 7, 9),
        (2, 95, 0, None),
    ]


@pytest.mark.parametrize("hot", [[], [1]])
def test_with_prior_aggregates_uses_one_shuffle_unless_key_is_hot(
    spark, monkeypatch, hot
):
    monkeypatch.setattr("shelfrank.core.history.hot_keys", lambda df, key: hot)
    history_rows = [(1, -3, 1, 5), (1, 10, 2, 9), (1, 10, 4, 7), (3, 0, 1, 1)]
    history_df = spark.createDataFrame(history_rows, ["key", "time", "n", "top"])
    as_of_rows = [
        (1, -3, "a"),
        (1, 10, "b"),
        (1, 10, "b"),
        (1, 11, "c"),
        (2, 95, "d"),
        (1, None, "e"),
    ]
    as_of_df = spark.createDataFrame(as_of_rows, ["key", "time", "name"])
    result_df = with_prior_aggregates(
        as_of_df, history_df, "key", ["n"], ["top"], period=10
    )
    assert to_sorted_tuples(result_df, "name", "n", "top") == [
        ("a", 0, None),
        ("b", 1, 5),
        ("b", 1, 5),
        ("c", 7, 9),
        ("d", 0, None),
        ("e", None, None),
    ]
    assert (
        hot
        or get_executed_plan(result_df).partition("Initial Plan")[0].count("Exchange")
        == 1
    )
