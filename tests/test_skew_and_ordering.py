"""Tests for skew handling, ranking and quantiles, including code paths specific to large groups."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.core.ordering import (
    score_desc_order,
    rank_within_groups,
    top_k,
    top_n,
    with_global_index,
)
from shelfrank.core.quantiles import (
    exact_quantiles,
    order_statistic,
    global_quantiles,
    compute_split_points,
)
from shelfrank.core.skew import hot_keys, lookup_join, salted_lookup_join
from tests.comparison import assert_same_rows, get_executed_plan, to_sorted_tuples

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with many tied scores, where user 7 accounts for a third of the rows."""
    return spark.range(0, 90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, id div 20 + 10) AS user_id",
        "id AS item_id",
        "double(xxhash64(id) % 50) AS score",
    )


def test_hot_keys_returns_only_skewed_keys(skewed):
    assert hot_keys(skewed, "user_id") == [7]
    assert hot_keys(skewed, "item_id") == []
    assert hot_keys(skewed.limit(0), "user_id") == []


def test_lookup_join_allows_aqe_skew_join_between_aggregations(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    max_item_df = skewed.groupBy("user_id").agg(F.max("item_id").alias("top"))

    def sum_gaps(joined_df):
        return joined_df.groupBy("user_id").agg(F.expr("sum(top - item_id) AS gap"))

    result_df = sum_gaps(lookup_join(skewed, max_item_df, "user_id"))
    assert "skew=true" in get_executed_plan(result_df)
    assert_same_rows(result_df, sum_gaps(skewed.join(max_item_df, "user_id")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_balances_partitions_without_aqe(skewed, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = skewed.withColumn("user_id", F.expr("nullif(user_id, 11)"))
    lookup_df = df.where("user_id % 5 != 0").groupBy("user_id").count()
    joined_df = salted_lookup_join(df, lookup_df, "user_id", how, salt="item_id")
    assert_same_rows(joined_df, df.join(lookup_df, "user_id", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_rank_within_groups_matches_row_number_on_skewed_data(skewed):
    window = Window.partitionBy("user_id").orderBy(*score_desc_order("score"))
    expected_df = skewed.withColumn("rank", F.row_number().over(window).cast("long"))
    assert_same_rows(
        rank_within_groups(skewed, "user_id", score_desc_order("score")), expected_df
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_prunes_hot_group_before_final_shuffle(skewed, k):
    top_k_df = top_k(skewed, ["user_id"], score_desc_order("score"), k)
    expected = skewed.where("user_id = 7").orderBy(*score_desc_order("score")).take(k)
    assert to_sorted_tuples(top_k_df.where("user_id = 7"), "rank", "item_id") == [
        (rank, row.item_id) for rank, row in enumerate(expected, 1)
    ]
    assert f"{k}, Partial" in get_executed_plan(
        top_k_df
    ) or "pmod(xxhash64" in get_executed_plan(top_k_df)


def test_global_index_follows_sort_order_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df, count = with_global_index(skewed, score_desc_order("score"), "position")
    positions = indexed_df.orderBy(*score_desc_order("score")).toArrow()["position"]
    assert count == 90_000
    assert positions.to_pylist() == list(range(count))


def test_top_n_ranks_highest_scoring_rows(skewed):
    expected = skewed.orderBy(*score_desc_order("score")).take(50)
    assert to_sorted_tuples(top_n(skewed, score_desc_order("score"), 50)) == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


@few_examples
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(10**12, 10**12 + 9), min_size=1
    )
)
def test_order_statistic_converges_to_exact_value(spark, values):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value BIGINT")
    actual = order_statistic(df, "value", lambda count: count // 2, sortable_rows=1)
    assert actual == sorted(values)[len(values) // 2]


def test_order_statistic_returns_none_for_out_of_range_index(spark):
    assert order_statistic(spark.range(3), "id", lambda count: count) is None
    assert order_statistic(spark.range(3), "id", lambda count: -1) is None


@pytest.mark.parametrize("sortable_rows", [2, 10_000])
def test_exact_quantiles_match_numpy(spark, sortable_rows):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=501) * 10.0 ** rng.integers(-30, 30, 501),
        "crowded": 1 + rng.random(400) * 1e-9,
        "tied": rng.integers(-1, 2, 300).astype(float),
        "extreme": np.array([-1e308, -5e-324, 0.0, 5e-324, 1e-320, 1e308]),
        "single": np.array([4.5]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("tied", None), ("void", None)], "key STRING, x DOUBLE"
    )
    probabilities = [0, 0.1, 0.5, 0.95, 0.999, 1]
    actual = dict(
        exact_quantiles(df, ["key"], "x", probabilities, sortable_rows).collect()
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), 1e-12, 1e-322
        )


def test_quantile_at_integer_rank_returns_exact_value(spark):
    assert global_quantiles(spark.range(91), "id", [0.7]) == [63.0]
    assert global_quantiles(spark.range(0), "id", [0.7]) is None


def test_split_points_are_equal_frequency_for_clustered_and_tied_values(spark):
    df = spark.range(1000).selectExpr(
        "stack(2, 'crowded', id + 1000000000, 'tied', if(id < 900, 0, id)) AS (key, x)"
    )
    assert to_sorted_tuples(compute_split_points(df, ["key"], "x", 4)) == [
        ("crowded", [1e9 + 249, 1e9 + 499, 1e9 + 749, 1e9 + 999]),
        ("tied", [0, 999]),
    ]
