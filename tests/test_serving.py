"""Tests for serving recommendations, including graceful degradation when the store is incomplete."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfrank.models.trees import Node, Ranker
from shelfrank.operators import serving
from shelfrank.operators.sessions import SESSION_FEATURES
from shelfrank.plans import serving_store
from shelfrank.plans.serving_store import ServingStore
from shelfrank.sources.schemas import CANDIDATES
from tests.comparison import to_sorted_tuples


@pytest.fixture
def requests(spark):
    rows = [(1, 100, 2), (1, 100, 2), (2, 999_999_999, 3)]
    rows += [(3, None, 5), (4, 100, 101), (5, 100, None)]
    return spark.createDataFrame(rows, "request_id BIGINT, user_id BIGINT, top_k INT")


@pytest.fixture
def store(spark):
    candidate_rows = [(100, 3, 0.5), (100, 2, 0.5), (100, 1, 0.03125)]
    return ServingStore(
        spark,
        candidates=spark.createDataFrame(candidate_rows, CANDIDATES),
        popular_items=spark.createDataFrame(
            [(3, 7), (1, 10), (2, -1)], "rank INT, item_id BIGINT"
        ),
    )


def test_failed_publish_preserves_previous_version(spark, store, tmp_path):
    failing_df = store.candidates.withColumn(
        "item_id", F.expr("bigint(raise_error('made up'))")
    )
    for _ in range(2):
        store.save(str(tmp_path))
        with pytest.raises(Exception, match="made up"):
            replace(store, candidates=failing_df, popular_items=None).save(
                str(tmp_path)
            )
        loaded_store = ServingStore.load(spark, str(tmp_path))
        assert loaded_store.fallback_ids() == [10, -1, 7]
        assert to_sorted_tuples(loaded_store.candidates) == to_sorted_tuples(
            store.candidates
        )


def test_reader_is_isolated_from_later_publishes(spark, store, tmp_path):
    reader = store.save(str(tmp_path))
    for size in (1, 2):
        replace(store, candidates=store.candidates.limit(size)).save(str(tmp_path))
    assert to_sorted_tuples(reader.candidates) == to_sorted_tuples(store.candidates)
    versions = (
        ServingStore.load(spark, str(tmp_path), version) for version in (1, 2, None)
    )
    assert [(v.version, v.candidates.count()) for v in versions] == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]
    with pytest.raises(FileNotFoundError):
        ServingStore.load(spark, str(tmp_path), 4)


@pytest.mark.parametrize("table", ["candidates", "lists"])
def test_user_lookup_reads_single_shard(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(serving_store, "CANDIDATES_PER_SHARD", 1000)
    candidates_df = spark.range(8000).selectExpr(
        "id div 4 user_id", "id item_id", "id / 2 retrieval_score"
    )
    tables = {
        "candidates": candidates_df,
        "lists": ServingStore(spark, candidates_df).personal_lists(),
    }
    store = ServingStore(spark, **{table: tables[table]}, candidate_count=8000)
    store = store.save(str(tmp_path))
    result_df = store.personal_lists(spark.range(5, 6).toDF("user_id"))
    assert to_sorted_tuples(result_df, "user_id", "personal.item_id") == [
        (5, [23, 22, 21, 20])
    ]
    assert (len(result_df.inputFiles()), len(getattr(store, table).inputFiles())) == (
        1,
        8,
    )


def test_ranking_uses_per_request_session_features(spark, store):
    without_carts = Node(1, 0.1, 3, 4)
    with_carts = Node(1, 0.1, 5, 6)
    leaves = [Node(value=value) for value in (0.0, 1.0, 9.0, 2.0)]
    tree = [Node(0, 0.0, 1, 2), without_carts, with_carts, *leaves]
    ranker = Ranker(["session_cart_count", "retrieval_score"], [tree])
    requests_df = spark.createDataFrame(
        [(1, 100, 1, 0.0), (2, 100, 2, 4.0), (3, 100, 1, 4.0), (4, 5, 1, 4.0)],
        "request_id BIGINT, user_id BIGINT, top_k INT, signal DOUBLE",
    ).withColumns(dict.fromkeys(SESSION_FEATURES, F.col("signal")))
    stale_candidates_df = store.candidates.withColumn("session_cart_count", F.lit(7.0))
    responses_df = serving.recommend_in_session(
        requests_df, stale_candidates_df, ranker, [42]
    )
    exploded_df = responses_df.select(
        "request_id", "fallback_used", F.inline("recommendations")
    )
    assert to_sorted_tuples(
        exploded_df, "request_id", "rank", "item_id", "score", "fallback_used"
    ) == [
        (1, 1, 2, 1.0, False),
        (2, 1, 1, 9.0, False),
        (2, 2, 2, 2.0, False),
        (3, 1, 1, 9.0, False),
        (4, 1, 42, 1.0, True),
    ]


def test_reserved_ids_are_never_personalized(requests, store):
    valid_df = serving.validate_requests(requests).where("reject_reason IS NULL")
    is_reserved = F.col("user_id") <= 100
    responses_df = serving.recommend(
        valid_df, store.personal_lists(), [9], always_cold=is_reserved
    )
    assert set(to_sorted_tuples(responses_df, "fallback_used")) == {(True,)}
