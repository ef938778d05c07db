"""Test cleaning, splitting and features on event logs small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank.core import skew
from shelfrank.functions.catalog import parse_category
from shelfrank.operators import cleaning, features, labels, popularity
from shelfrank.settings import CleaningSettings
from shelfrank.sources.schemas import CANDIDATES, SHOP_EVENTS
from tests.comparison import assert_same_rows, get_executed_plan, to_sorted_tuples

EVENT_ROWS = [
    (1, 1000, 1, "view", 10, None),
    (2, 1000, 1, "addtocart", 10, None),
    (3, 2000, 1, "addtocart", 11, None),
    (4, 3000, 2, "view", 10, None),
    (5, 4000, 2, "transaction", 10, 77),
    (6, 5000, 3, "view", 12, None),
    (7, 6000, 2, "view", 11, None),
    (8, 7000, 1, "view", 12, None),
    (9, 7000, 4, "view", 10, None),
    (10, 7000, 4, "view", 11, None),
]


@pytest.fixture(scope="module")
def events(spark):
    return cleaning.normalize_events(spark.createDataFrame(EVENT_ROWS, SHOP_EVENTS))


@pytest.fixture(scope="module")
def split(events):
    return cleaning.chronological_split(events, CleaningSettings())


def test_split_keeps_expected_train_and_test_rows(split):
    assert split.cutoff_ms == 7000
    assert to_sorted_tuples(split.train, "seq", "event_weight") == [
        (1, 1),
        (3, 2),
        (4, 1),
        (5, 3),
        (7, 1),
    ]
    assert to_sorted_tuples(split.test, "seq") == [(8,)]


def test_features_use_only_train_events(split):
    seconds_per_day = 86_400
    assert to_sorted_tuples(popularity.popular_items(split.train)) == [
        (1, 10, 5),
        (2, 11, 3),
    ]
    assert to_sorted_tuples(features.user_features(split.train)) == [
        (1, 2, 1, 1, 0, 4 / seconds_per_day),
        (2, 3, 2, 0, 1, 0),
    ]
    assert to_sorted_tuples(features.item_features(split.train)) == [
        (10, 3, 2, 0, 1, 2, 1 / 3, 2 / seconds_per_day, -1),
        (11, 2, 1, 1, 0, 2, 0, 0, -1),
    ]


def test_item_without_train_events_gets_category_zero(spark, split):
    candidates_df = spark.createDataFrame(
        [(1, 10, 0.5), (1, 12, 0.4), (9, 10, 0.1)], CANDIDATES
    )
    ranking_df = features.ranking_dataset(candidates_df, split.train, split.test)
    assert to_sorted_tuples(
        ranking_df, "user_id", "item_id", "label", "user_total_events", "category_id"
    ) == [
        (1, 10, 0, 2, -1),
        (1, 12, 1, 2, 0),
        (9, 10, 0, 0, -1),
    ]


def test_cleaning_with_skewed_users_matches_stepwise_cleaning(spark):
    """User 1 is a bot. User 2 is an equally hot key, but only has duplicates of three events."""
    events = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id AS seq",
        "CASE id % 3 WHEN 1 THEN 1 WHEN 2 THEN 2 ELSE id div 7 + 10 END AS user_id",
        "if(id % 3 = 2, id % 9, id div 4) AS timestamp_ms",
        "5L AS item_id",
    )
    active_df = cleaning.get_active_user_events(events, 2, 500).select(events.columns)
    expected_df = cleaning.filter_user_activity(cleaning.dedup_events(events), 2, 500)
    assert_same_rows(active_df, expected_df.select(events.columns))
    assert to_sorted_tuples(active_df.where("user_id < 10"), "user_id", "seq") == [
        (2, 2),
        (2, 5),
        (2, 8),
    ]


def test_events_without_skew_are_shuffled_once(events):
    final_plan = get_executed_plan(
        cleaning.get_active_user_events(events, 2, 500)
    ).split("Initial Plan")[0]
    assert final_plan.count("Exchange") == 1


def test_parse_category_truncates_without_float_rounding(spark):
    cases = {
        "7": 7,
        "12.7": 12,
        "12.": 12,
        ".5": 0,
        "-.5": 0,
        "-3.9": -3,
        "3e1": 30,
        " 42 ": 42,
    }
    cases |= {
        "007": 7,
        "0.05e2": 5,
        "120E-1": 12,
        "0e99": 0,
        "2.99999999999999999999": 2,
    }
    cases |= {
        "999999999999999.99": 999_999_999_999_999,
        "0" * 999 + "8": 8,
        "1e-99999999999": 0,
    }
    cases |= dict.fromkeys(
        ["1e15", "1e99999999999", "n5", "5d", "NaN", "", "4\n", "e3", None], -1
    )
    texts_df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(texts_df.select("text", parse_category("text")).collect()) == cases


def test_rates_round_half_to_even(spark):
    events = spark.range(32).selectExpr(
        "1 AS item_id", "id AS user_id", "if(id = 0, 'addtocart', 'view') AS event"
    )
    assert features.item_engagement_rates(events).first().item_cart_rate == 0.0312


@pytest.mark.parametrize("count", [0, 4, 5, 1003])
def test_holdouts_select_exact_fraction_regardless_of_partitioning(spark, count):
    users_df = spark.range(-2, count - 2).toDF("user_id")
    held_out = to_sorted_tuples(
        users_df.where(labels.random_holdout(users_df, 0.2, 42))
    )
    assert len(held_out) == count // 5
    assert (
        to_sorted_tuples(
            users_df.where(labels.random_holdout(users_df.repartition(3), 0.2, 42))
        )
        == held_out
    )
    highest_ids_df = users_df.where(labels.ordered_holdout(users_df, 0.2))
    assert (
        to_sorted_tuples(highest_ids_df) == to_sorted_tuples(users_df)[count * 4 // 5 :]
    )
    if count > 1000:
        assert sum(user_id for (user_id,) in held_out) / len(held_out) == pytest.approx(
            500, abs=60
        )
        assert (
            to_sorted_tuples(users_df.where(labels.random_holdout(users_df, 0.2, 43)))
            != held_out
        )


@pytest.fixture
def long_log(spark):
    """Return a skewed log where one event makes up 10% of the rows and all others appear twice."""
    return spark.range(8000).selectExpr(
        "id AS seq",
        "if(id < 800, 0, id div 2) AS timestamp_ms",
        "nullif(timestamp_ms div 4, 500) AS user_id",
        "timestamp_ms % 50 AS item_id",
    )


def get_max_partition_size(df) -> int:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts().max()


def test_large_log_is_cleaned_in_bounded_partitions(long_log, monkeypatch):
    expected = to_sorted_tuples(cleaning.get_active_user_events(long_log, 2, 500))
    monkeypatch.setattr(skew, "MAX_PARTITION_ROWS", 250)
    active_df = cleaning.get_active_user_events(long_log, 2, 500)
    assert (
        to_sorted_tuples(active_df) == expected
        and get_max_partition_size(active_df) <= 250
    )
