"""Pack ranker training rows into per-user query lists of bounded length with binned features.

Each column of a list is stored as one binary value, which Spark passes to Python without decoding.
Users who exceed the list size limit are split into slices, which are ranked across multiple tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.arrays import (
    to_binary_array,
    to_blobs,
    to_byte_matrix,
    as_matrix,
    from_blobs,
    list_lengths,
    argsort_within_groups,
    positions_within_groups,
)
from shelfrank.core.quantiles import compute_split_points
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions.numeric import to_double_array
from shelfrank.models.trees import (
    NULL_BIN,
    Tree,
    BinnedTreeEvaluator,
    apply_feature_udf,
)
from shelfrank.settings import RankingSettings

MAX_LIST_ROWS = 65_536
_ROWS_AT_ONCE = 65_536

HEADER_SCHEMA = (
    "user_id BIGINT, slice BIGINT, is_validation BOOLEAN, ideal ARRAY<DOUBLE>"
)
HEADER_COLUMNS = ["user_id", "slice", "is_validation", "ideal"]
_LISTS_SCHEMA = (
    f"{HEADER_SCHEMA}, row_ids BINARY, labels BINARY, bins BINARY, scores BINARY"
)


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> list[np.ndarray]:
    """Return the upper edges of each feature's quantile bins. One of the ``n_bins`` is for nulls."""
    values = df.select(
        F.posexplode(to_double_array(features)).alias("feature", "value")
    )
    split_points = dict(
        compute_split_points(values, ["feature"], "value", n_bins - 1).collect()
    )
    return [
        np.array([*split_points.get(i, [])[:-1], sys.float_info.max])
        for i in range(len(features))
    ]


def bin_features(
    df: DataFrame,
    features: Sequence[str],
    edges: Sequence[np.ndarray],
    settings: RankingSettings,
    max_rows: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Bin the features, and separate users who fit in one list from those who need slicing.

    Return the rows of single-list users and the materialized rows of sliced users (``None`` if
    there are none). ``df`` needs ``user_id``, ``row_id``, ``label`` and ``is_validation``. Output
    rows gain ``bins``, ``slice`` and ``ideal``, the user's ideal DCG at each tracked depth.
    """

    def assign_bins(columns: np.ndarray) -> pa.Array:
        bin_indices = np.column_stack(list(map(np.searchsorted, edges, columns)))
        return to_binary_array(np.where(np.isnan(columns.T), NULL_BIN, bin_indices))

    def bin_user_rows(users: DataFrame) -> DataFrame:
        return (
            salted_lookup_join(df, users, "user_id", "inner", salt="row_id")
            .withColumn("slice", F.expr("pmod(xxhash64(row_id), slices)"))
            .withColumn("bins", apply_feature_udf(features, assign_bins, "BINARY"))
            .select(*HEADER_COLUMNS, "row_id", "label", "bins")
        )

    user_stats = materialize(_groups(df, settings, max_rows))
    sliced_users = user_stats.where("slices > 1")
    sliced_rows = (
        None if sliced_users.isEmpty() else materialize(bin_user_rows(sliced_users))
    )
    return bin_user_rows(user_stats.where("slices = 1")), sliced_rows


def pack_query_lists(df: DataFrame) -> DataFrame:
    """Pack the rows from :func:`bin_features` into one list per user and slice.

    Each list is sorted by ascending ``row_id``, with scores initialized to 0.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, labels, bins = batch["entries"].flatten().flatten()
            columns = {
                "row_ids": np.asarray(row_ids),
                "labels": np.asarray(labels),
                "bins": to_byte_matrix(bins),
                "scores": np.zeros(len(labels)),
            }
            packed = batch.drop_columns("entries")
            for name, values in columns.items():
                packed = packed.append_column(
                    name, to_blobs(values, list_lengths(batch["entries"]))
                )
            yield packed

    entries = F.sort_array(F.collect_list(F.struct("row_id", "label", "bins")))
    header_aggs = (F.first(name).alias(name) for name in HEADER_COLUMNS[2:])
    lists = df.groupBy("user_id", "slice").agg(*header_aggs, entries.alias("entries"))
    return lists.mapInArrow(pack_batches, _LISTS_SCHEMA)


def _groups(df: DataFrame, settings: RankingSettings, max_rows: int) -> DataFrame:
    """Compute each eligible user's slice count and ideal DCGs from their label counts.

    Validation users without a positive label are dropped, since their NDCG is undefined. Training
    users whose labels are all equal produce no gradients, and are kept only if
    ``settings.count_uniform_lists`` is set.
    """
    depths = settings.tracked_depths
    repeat_label = (
        f"tier -> array_repeat(tier.label, int(least(tier.count, {max(depths)})))"
    )
    top_labels = f"slice(flatten(transform(tiers, {repeat_label})), 1, {max(depths)})"
    gains = (
        f"transform({top_labels}, (label, i) -> (power(2, label) - 1) / log2(i + 2))"
    )
    ideal_dcgs = ", ".join(
        f"aggregate(slice(gains, 1, {k}), 0D, (sum, g) -> sum + g)" for k in depths
    )
    training_filter = f"size(tiers) > 1 OR {settings.count_uniform_lists}"
    return (
        df.groupBy("user_id", "is_validation", "label")
        .count()
        .groupBy("user_id", "is_validation")
        .agg(
            F.expr("sort_array(collect_list(struct(label, count)), false) AS tiers"),
            F.expr(f"ceil(sum(count) / {max_rows}) AS slices"),
        )
        .where(f"if(is_validation, tiers[0].label > 0, {training_filter})")
        .withColumn("gains", F.expr(gains))
        .selectExpr("user_id", "slices", f"array({ideal_dcgs}) AS ideal")
    )


class ListBatch:
    """Query lists unpacked into flat arrays, with the output of ``trees`` added to their scores.

    For each row, ``owners`` is the index of its list and ``ranks`` its 0-based rank in that list.
    Bands of a sliced list have no scores. Their ``given`` column instead supplies each row's
    precomputed rank in the full list, plus its gradient and Hessian, exposed as ``given_weights``.
    """

    def __init__(self, lists: pa.RecordBatch, trees: Sequence[Tree]) -> None:
        self.lists = lists
        self.sizes = np.asarray(pc.binary_length(lists["labels"]))
        self.owners = np.repeat(np.arange(len(lists)), self.sizes)
        self.ideal = as_matrix(lists["ideal"])
        self.labels = from_blobs(lists["labels"], np.int8)
        self.bins = (
            from_blobs(lists["bins"], np.uint8).reshape(len(self.labels), -1).T.copy()
        )
        if "given" in lists.column_names:
            self.ranks, *self.given_weights = (
                from_blobs(lists["given"], float).reshape(-1, 3).T
            )
        else:
            stored_scores = from_blobs(lists["scores"], np.float64)
            self.scores = sum(
                map(BinnedTreeEvaluator(self.bins).leaf_values, trees), stored_scores
            )
            self.ranks = np.empty(len(self.labels))
            self.given_weights = None
            self.ranks[argsort_within_groups(-self.scores, self.sizes)] = (
                positions_within_groups(self.sizes)
            )

    @classmethod
    def split(cls, lists: pa.RecordBatch, trees: Sequence[Tree]) -> Iterator[ListBatch]:
        """Split an Arrow batch into chunks small enough to fit in the CPU cache."""
        chunk_ids = (
            np.cumsum(np.asarray(pc.binary_length(lists["labels"]))) // _ROWS_AT_ONCE
        )
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        return (
            cls(lists.slice(*chunk_range), trees) for chunk_range in zip(starts, counts)
        )


def add_tree_scores(lists: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add the trees' predictions to the stored scores, so later passes need not re-evaluate them."""

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in ListBatch.split(batch, trees):
                scores = to_blobs(chunk.scores, chunk.sizes)
                yield chunk.lists.set_column(
                    batch.column_names.index("scores"), "scores", scores
                )

    return lists.mapInArrow(rescore, lists.schema)
