"""Regression tree ensemble ranker: node table serialization and candidate scoring.

Trees are evaluated in NumPy, one Arrow batch at a time. As nested SQL ``CASE`` expressions, a model
with thousands of nodes would be slow to plan and exceed the JVM method size limit. Nodes are stored
in one flat array, and a large ranker is loaded and sent to executors in groups of complete trees.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.arrays import to_list_array
from shelfrank.sources.schemas import TRAINED_NODES

LEAF = -1
# Sentinel for null in features binned to uint8.
NULL_BIN = 255
NODES_PER_GROUP = 500_000


class InvalidRankerError(ValueError):
    """Raised when a node table does not describe complete trees over the expected features."""


class Node(NamedTuple):
    """A tree node. Rows with ``feature <= threshold`` go left, as do nulls if ``null_left``."""

    feature: int = LEAF
    threshold: float = 0.0
    left: int = 0
    right: int = 0
    value: float = 0.0
    gain: float = 0.0
    cover: int = 1
    null_left: bool = False

    def goes_left(self, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that go left. ``columns`` has shape (features, rows)."""
        values = columns[self.feature]
        if values.dtype != np.uint8:
            return (
                ~(values > self.threshold)
                if self.null_left
                else values <= self.threshold
            )
        # Compare against an int; a float would make NumPy upcast the whole array to float64.
        left_mask = values <= int(self.threshold)
        return left_mask | (values == NULL_BIN) if self.null_left else left_mask


# Nodes are in topological order: the root first, and every parent before its children.
Tree = Sequence[Node]
_NODE_DTYPE = np.dtype(
    list(zip(Node._fields, ("i4", "f8", "i4", "i4", "f8", "f8", "i8", "?")))
)


class FlatTrees(Sequence):
    """Trees stored contiguously in one array (41 bytes per node) and unpacked on access."""

    def __init__(self, nodes: np.ndarray, sizes: Sequence[int]) -> None:
        self.nodes = nodes
        self.sizes = np.asarray(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> FlatTrees:
        """Convert ``trees`` to the flat representation, unless already flat."""
        if isinstance(trees, cls):
            return trees
        nodes = np.array([node for tree in trees for node in tree], _NODE_DTYPE)
        return cls(nodes, [len(tree) for tree in trees])

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, index: int | slice) -> Tree | list[Tree]:
        if isinstance(index, slice):
            return [self[i] for i in range(len(self))[index]]
        start = self.starts[index]
        return list(
            map(Node._make, self.nodes[start : start + self.sizes[index]].tolist())
        )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Sequence) and list(self) == list(other)

    def groups(self, nodes_per_group: int) -> Iterator[FlatTrees]:
        """Split into groups of complete trees, each less than one tree over ``nodes_per_group``."""
        _, group_starts = np.unique(self.starts // nodes_per_group, return_index=True)
        node_chunks = np.split(self.nodes, self.starts[group_starts[1:]])
        return map(FlatTrees, node_chunks, np.split(self.sizes, group_starts[1:]))


def reached_nodes(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. ``columns`` has shape (features, rows)."""
    leaf_indices = np.zeros(columns.shape[1], np.min_scalar_type(len(tree)))
    pending_masks = {0: np.ones(columns.shape[1], bool)}
    for node_index, node in enumerate(tree):
        mask = pending_masks.pop(node_index)
        if node.feature == LEAF:
            leaf_indices += mask.view(np.uint8) * leaf_indices.dtype.type(node_index)
        else:
            pending_masks[node.left] = mask & node.goes_left(columns)
            pending_masks[node.right] = mask ^ pending_masks[node.left]
    return leaf_indices


class BinnedTreeEvaluator:
    """Evaluates many trees on the same binned rows, caching the result of each distinct split.

    The cache stays small: masks take one bit per row, and binning bounds the number of splits.
    """

    def __init__(self, binned: np.ndarray) -> None:
        self._binned, self._lefts = binned, {}

    def reached_nodes(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf index, reconstructed from one bit plane per bit of the index."""
        num_rows = self._binned.shape[1]
        pending_masks = {0: np.full(math.ceil(num_rows / 8), 255, np.uint8)}
        bit_planes = [
            np.zeros_like(pending_masks[0]) for _ in range((len(tree) - 1).bit_length())
        ]
        for node_index, node in enumerate(tree):
            mask = pending_masks.pop(node_index)
            if node.feature != LEAF:
                pending_masks[node.left] = mask & self._going_left(node)
                pending_masks[node.right] = mask ^ pending_masks[node.left]
                continue
            for bit, plane in enumerate(bit_planes):
                if node_index >> bit & 1:
                    plane |= mask
        leaf_indices = np.zeros(num_rows, np.min_scalar_type(len(tree)))
        for plane in reversed(bit_planes):
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(plane, count=num_rows)
        return leaf_indices

    def leaf_values(self, tree: Tree) -> np.ndarray:
        """Return the tree's contribution to each row's score."""
        return np.array([node.value for node in tree]).take(self.reached_nodes(tree))

    def _going_left(self, node: Node) -> np.ndarray:
        split_key = node.feature, node.threshold, node.null_left
        if split_key not in self._lefts:
            self._lefts[split_key] = np.packbits(node.goes_left(self._binned))
        return self._lefts[split_key]


def leaf_values(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the tree's contribution to each row's score."""
    return np.array([node.value for node in tree]).take(reached_nodes(tree, columns))


def summed_values(trees: Iterable[Tree], columns: np.ndarray) -> pa.Array:
    """Return the sum of the leaf values of all trees for each row."""
    return pa.array(
        sum((leaf_values(tree, columns) for tree in trees), np.zeros(columns.shape[1]))
    )


def apply_feature_udf(
    features: Sequence[str], func: Callable[[np.ndarray], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to each Arrow batch's feature matrix. Only ``features`` leave the JVM."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(
            np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        )

    return F.arrow_udf(process_batch, data_type)(
        *(F.expr(f"double({name})") for name in features)
    )


@dataclass
class Ranker:
    """A tree ensemble in boosting order. Nodes reference ``features`` by index."""

    features: Sequence[str]
    trees: Sequence[Tree] = ()

    def __post_init__(self) -> None:
        self.features, self.trees = tuple(self.features), FlatTrees.of(self.trees)

    @classmethod
    def from_table(cls, nodes: DataFrame, features: Sequence[str]) -> Ranker:
        """Load a node table in chunks, raising :class:`InvalidRankerError` if it is malformed.

        If the ``null_left`` column is missing or null, nulls go right.
        """
        num_chunks = max(math.ceil(nodes.count() / NODES_PER_GROUP), 1)
        chunk_id = F.pmod(F.xxhash64("tree_id"), F.lit(num_chunks))
        chunks = [
            _flatten_trees(nodes.where(chunk_id == i).toArrow(), features)
            for i in range(num_chunks)
        ]
        flat_nodes, tree_ids = map(np.concatenate, zip(*chunks))
        sorted_nodes = flat_nodes[np.argsort(tree_ids, kind="stable")]
        return cls(
            features,
            FlatTrees(sorted_nodes, np.unique(tree_ids, return_counts=True)[1]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a node table. A leaf has an empty feature name and points to itself."""
        nodes, sizes = self.trees.nodes, self.trees.sizes
        indices = np.arange(len(nodes))
        offsets = self.trees.starts.repeat(sizes)
        is_leaf = nodes["feature"] == LEAF
        left, right = (
            np.where(is_leaf, indices, offsets + nodes[side])
            for side in ("left", "right")
        )
        depths = np.zeros(len(nodes), np.int32)
        for depth, level in enumerate(
            _iter_tree_levels(self.trees.starts, is_leaf, left, right)
        ):
            depths[level] = depth
        table = {
            "node_id": indices + 1,
            "tree_id": np.arange(1, len(sizes) + 1).repeat(sizes),
            "node_depth": depths,
            "is_leaf": is_leaf,
            "feature": pa.array(["", *self.features]).take(nodes["feature"] - LEAF),
            "threshold": nodes["threshold"],
            "left_id": left + 1,
            "right_id": right + 1,
            "leaf_value": nodes["value"],
            **{name: nodes[name] for name in ("gain", "cover", "null_left")},
        }
        return spark.createDataFrame(
            pa.table(table) if len(nodes) else [], TRAINED_NODES
        )

    def score(self) -> Column:
        """Return the raw score (sum of leaf values), comparable only within one candidate list."""
        partial_scores = (
            apply_feature_udf(self.features, partial(summed_values, group), "DOUBLE")
            for group in self.trees.groups(NODES_PER_GROUP)
        )
        return reduce(operator.add, partial_scores)

    def staged_scores(self) -> Column:
        """Return an array column with the cumulative score after each tree."""

        def accumulate_scores(columns: np.ndarray) -> pa.Array:
            return to_list_array(
                np.cumsum([leaf_values(tree, columns) for tree in self.trees], 0).T
            )

        return apply_feature_udf(self.features, accumulate_scores, "ARRAY<DOUBLE>")


def score_candidates(dataset: DataFrame, ranker: Ranker | None) -> DataFrame:
    """Add ``pred_score``, falling back to ``retrieval_score`` if the ranker is missing or empty."""
    has_trees = ranker is not None and ranker.trees
    return dataset.withColumn(
        "pred_score", ranker.score() if has_trees else F.col("retrieval_score")
    )


def _iter_tree_levels(
    roots: np.ndarray, is_leaf: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Traverse all trees breadth-first, yielding the node indices at each depth."""
    level = roots
    visited = np.zeros(len(is_leaf), bool)
    while len(level):
        if (
            level.min() < 0
            or visited[level].any()
            or len(np.unique(level)) < len(level)
        ):
            raise InvalidRankerError(
                "The ranker refers to an unknown node, or twice to the same."
            )
        visited[level] = True
        yield level
        split_nodes = level[~is_leaf[level]]
        level = np.column_stack([left[split_nodes], right[split_nodes]]).ravel()


def _flatten_trees(
    table: pa.Table, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of complete trees, breadth-first within each tree, and their tree ids."""
    null_left = (
        table["null_left"].fill_null(False)
        if "null_left" in table.column_names
        else False
    )
    required_cols = [name for name in table.column_names if name != "null_left"]
    if any(table[name].null_count for name in required_cols):
        raise InvalidRankerError("The ranker's node table has missing values.")
    arrays = {
        name: np.asarray(table[name]) for name in required_cols if name != "feature"
    }
    node_ids = pd.Index(arrays["node_id"])
    is_leaf = arrays["is_leaf"]
    feature_indices = np.asarray(
        pc.index_in(table["feature"], pa.array(features)).fill_null(LEAF)
    )
    if node_ids.has_duplicates or (feature_indices[~is_leaf] == LEAF).any():
        raise InvalidRankerError(
            "The ranker has a node id twice, or splits on an unknown feature."
        )

    left = node_ids.get_indexer(arrays["left_id"])
    right = node_ids.get_indexer(arrays["right_id"])
    roots = np.flatnonzero(arrays["node_depth"] == 0)
    order = np.concatenate([roots[:0], *_iter_tree_levels(roots, is_leaf, left, right)])
    order = order[np.argsort(arrays["tree_id"][order], kind="stable")]
    tree_ids = arrays["tree_id"][order]
    local_ids = np.zeros(len(table), np.int64)
    local_ids[order] = np.arange(len(order)) - np.searchsorted(tree_ids, tree_ids)

    nodes = np.zeros(len(table), _NODE_DTYPE)
    split_fields = (
        feature_indices,
        arrays["threshold"],
        local_ids[left],
        local_ids[right],
        0,
        arrays["gain"],
    )
    splits = Node(*split_fields, arrays["cover"], np.asarray(null_left))
    leaves = Node(value=arrays["leaf_value"], cover=arrays["cover"])
    for name, leaf_field, split_field in zip(Node._fields, leaves, splits):
        nodes[name] = np.where(is_leaf, leaf_field, split_field)
    return nodes[order], tree_ids
