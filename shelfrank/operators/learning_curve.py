"""Ranker NDCG after each boosting iteration, which shows where adding trees stops helping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import (
    to_list_array,
    as_matrix,
    list_lengths,
    positions_within_groups,
)
from shelfrank.core.ordering import score_desc_order, top_k
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions.numeric import to_double_array
from shelfrank.models.query_lists import MAX_LIST_ROWS
from shelfrank.models.trees import Ranker, leaf_values

_LISTS_PER_BATCH = 256


def learning_curve(
    dataset: DataFrame,
    ranker: Ranker,
    cutoffs: Sequence[int] = (5, 10, 20),
    max_list_rows: int = MAX_LIST_ROWS,
) -> DataFrame:
    """Compute mean NDCG for each tree count, over users with a positive ``label``.

    Each user's list is shuffled once and then re-ranked after each tree. Lists longer than
    ``max_list_rows`` are first pruned, in parallel, to the rows that can affect the metrics.
    """
    dataset = materialize(dataset)
    groups = materialize(
        dataset.groupBy("user_id")
        .agg(
            (F.count("*") > max_list_rows).alias("is_long"),
            F.sum("label").alias("positives"),
        )
        .where("positives > 0")
    )
    candidates = salted_lookup_join(dataset, groups, "user_id", "inner", salt="item_id")
    if ranker.trees and not groups.where("is_long").isEmpty():
        pruned = _filter_top_k_candidates(
            candidates.where("is_long"), ranker, max(cutoffs)
        )
        candidates = candidates.where("NOT is_long").unionByName(pruned)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _LISTS_PER_BATCH):
                yield _ndcg_by_tree(
                    batch.slice(start, _LISTS_PER_BATCH), ranker, cutoffs
                )

    entry = F.struct(
        "item_id", "label", to_double_array(ranker.features).alias("inputs")
    )
    tree_counts = dataset.sparkSession.range(1, len(ranker.trees) + 1, numPartitions=1)
    return (
        candidates.groupBy("user_id", "positives")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .mapInArrow(evaluate_batches, "trees BIGINT, users BIGINT, sums ARRAY<DOUBLE>")
        .union(tree_counts.selectExpr("id", "0", "NULL"))
        .groupBy(F.expr("int(trees) AS tree_count"))
        .agg(
            F.sum("users").alias("user_count"),
            *(
                F.expr(f"sum(sums[{i}]) / sum(users) AS ndcg_at_{k}")
                for i, k in enumerate(cutoffs)
            ),
        )
    )


def _filter_top_k_candidates(
    candidates: DataFrame, ranker: Ranker, k: int
) -> DataFrame:
    """Keep the candidates that rank in their user's top ``k`` at any boosting iteration."""
    score_cols = F.posexplode(ranker.staged_scores()).alias("tree", "score")
    staged_scores = candidates.select("user_id", "item_id", score_cols)
    top_candidates = top_k(
        staged_scores, ["user_id", "tree"], score_desc_order("score"), k
    )
    return candidates.join(top_candidates, ["user_id", "item_id"], "left_semi")


def _ndcg_by_tree(
    batch: pa.RecordBatch, ranker: Ranker, cutoffs: Sequence[int]
) -> pa.RecordBatch:
    sizes = list_lengths(batch["entries"])
    entries = batch["entries"].flatten()
    group_ids = np.repeat(np.arange(len(batch), dtype=np.int16), sizes)
    ranks = positions_within_groups(sizes)
    labels = np.asarray(entries.field("label"))
    feature_columns = as_matrix(entries.field("inputs")).T.copy()

    # Precompute the NDCG contribution of a positive label at each rank, per list and cutoff.
    ideal_dcg = np.cumsum(1 / np.log2(np.arange(max(cutoffs)) + 2))
    positives = np.asarray(batch["positives"])[group_ids]
    discounts = 1 / np.log2(ranks + 2)
    ndcg_weights = np.array(
        [(ranks < k) * discounts / ideal_dcg[positives.clip(1, k) - 1] for k in cutoffs]
    )

    scores = np.zeros(len(labels))
    ndcg_sums = np.zeros((len(ranker.trees), len(cutoffs)))
    for tree_index, tree in enumerate(ranker.trees):
        scores += leaf_values(tree, feature_columns)
        ndcg_sums[tree_index] = ndcg_weights @ labels[np.lexsort((-scores, group_ids))]
    tree_counts = np.arange(1, len(ndcg_sums) + 1)
    return pa.record_batch(
        {
            "trees": tree_counts,
            "users": np.full_like(tree_counts, len(batch)),
            "sums": to_list_array(ndcg_sums),
        }
    )
