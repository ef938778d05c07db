"""Tests that joins balance a hot key holding a third of the rows, with auto-broadcast and AQE disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shelfrank.core.scratch import materialize
from shelfrank.models.trees import Node, Ranker, score_candidates
from shelfrank.operators import (
    features,
    serving,
    sessions,
)
from shelfrank.streaming import monitoring
from tests.comparison import get_executed_plan


@pytest.fixture(scope="module")
def log(spark):
    """Return a skewed event log where user 0, item 0 and timestamp 0 each account for a third of the rows."""
    return materialize(
        spark.range(1, 6001, numPartitions=4).selectExpr(
            "id AS seq",
            "if(id % 3 = 0, 0, id div 3 + 1) AS user_id",
            "if(id % 3 = 1, 0, id div 2 + 1) AS item_id",
            "if(id % 3 = 2, 0, id * 60000) AS timestamp_ms",
            "'view' AS event",
        )
    )


@pytest.fixture
def unaided(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def vectors(events_df, key: str):
    return events_df.select(key).distinct().withColumn("factors", F.expr("array(1F)"))


def attach_sessions(events_df, _):
    sessions.attach_session_signals(events_df, events_df)


def store_guardrail_windows(events_df, output_dir):
    impressions_df = events_df.selectExpr(
        "seq AS impression_id",
        "'control' AS arm",
        "timestamp_millis(timestamp_ms) AS shown_at",
        "200 AS http_status",
        "1D AS latency_ms",
        "false AS fallback_used",
    )
    monitoring.guardrail_windows(impressions_df, output_dir).store(impressions_df, 0)


def test_candidates_are_shuffled_twice_before_partial_top_k(log, unaided):
    candidates_df = materialize(
        log.selectExpr("user_id", "item_id", "double(seq) AS retrieval_score")
    )
    ranker = Ranker(features.RANKER_FEATURES, [[Node(value=1.0)]])
    features_df = features.ranking_dataset(candidates_df, log, log)
    top_k_df = serving.top_k_lists(score_candidates(features_df, ranker))
    # The plan is printed depth first, and the candidates are the leftmost input of every join.
    candidate_subplan = (
        get_executed_plan(top_k_df).partition("10, Partial")[2].partition("FileScan")[0]
    )
    assert candidate_subplan.count("Exchange") == 2
