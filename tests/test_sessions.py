"""Tests for current and point-in-time session signals."""

from __future__ import annotations

import random

import pytest

from shelfrank.operators.sessions import session_signals, session_signals_at
from tests.comparison import to_sorted_tuples

MINUTE_MS = 60_000


def create_events_df(spark, events: list[tuple]):
    rows = [(seq, *event) for seq, event in enumerate(events)]
    return spark.createDataFrame(
        rows, "seq INT, user_id BIGINT, timestamp_ms BIGINT, event STRING"
    )


def brute_force_session_features(
    events: list[tuple], user_id: int, as_of_ms: int
) -> tuple:
    history = [
        (ts, event)
        for event_user_id, ts, event in events
        if event_user_id == user_id and ts <= as_of_ms
    ]
    if not history:
        return (0, 0, 0, 0)
    latest_ts = max(ts for ts, _ in history)
    timestamps, event_types = zip(
        *(row for row in history if row[0] >= latest_ts - 15 * MINUTE_MS)
    )
    cart_count = event_types.count("addtocart")
    return (
        len(event_types),
        cart_count,
        cart_count / (event_types.count("view") + 1e-5),
        (latest_ts - min(timestamps)) / 1000,
    )


def test_session_signals_use_trailing_window(spark):
    events = [
        (1, -25 * MINUTE_MS, "view"),
        (1, -10 * MINUTE_MS, "view"),
        (1, -2 * MINUTE_MS, "addtocart"),
    ]
    events += [(2, minute * MINUTE_MS, "view") for minute in (0, 10, 20)]
    events += [
        (3, 0, None),
        (3, 15 * MINUTE_MS, "View"),
        (4, 5, "addtocart"),
        (5, None, "addtocart"),
    ]
    assert to_sorted_tuples(
        session_signals(create_events_df(spark, [*events, (None, 0, "view")]))
    ) == [
        (1, 2, 1, pytest.approx(0.99999), 480),
        (2, 2, 0, 0, 600),
        (3, 2, 0, 0, 900),
        (4, 1, 1, pytest.approx(100_000), 0),
        (5, 0, 0, 0, 0),
    ]


def test_point_in_time_signals_match_brute_force_across_period_boundaries(spark):
    rng = random.Random(1)

    def random_timestamp_ms() -> int:
        boundary_minute = rng.choice([-120, 0, 120, 240, 2400])
        return (
            boundary_minute + rng.choice([-16, -15, -7, 0, 8, 15, 16])
        ) * MINUTE_MS + rng.randint(-1, 1)

    event_types = ["view", "addtocart", None]
    events = [
        (rng.randrange(12), random_timestamp_ms(), rng.choice(event_types))
        for _ in range(200)
    ]
    requests = [(i, rng.randrange(13), random_timestamp_ms()) for i in range(600)]
    requests_df = spark.createDataFrame(
        requests * 2, "request_id BIGINT, user_id BIGINT, ms BIGINT"
    )
    requests_df = requests_df.selectExpr(
        "*", "timestamp_micros(ms * 1000 + 999) AS requested_at"
    )
    assert to_sorted_tuples(
        session_signals_at(requests_df, create_events_df(spark, events))
    ) == [
        (i, user_id, *brute_force_session_features(events, user_id, ts))
        for i, user_id, ts in requests
    ]
