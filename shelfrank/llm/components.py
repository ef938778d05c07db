"""Connected components by iterative graph contraction (Lacki, Mirrokni and Wlodarczyk 2018)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import IterationState, materialize
from shelfrank.core.skew import salted_lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b``.

    Each component is labelled with one of its nodes. In each iteration, every node takes the label
    of the lowest-ranked node among itself and its neighbours, and only edges between different
    labels are kept. The first iteration ranks nodes by value, which resolves all stars centred on
    their smallest node. Later iterations use a new pseudorandom ranking, so that chains shrink by
    a constant factor and the number of iterations is logarithmic.
    """
    state = IterationState(edges.sparkSession)
    mappings = []
    while not mappings or not edges.isEmpty():
        rank = F.xxhash64("name", F.lit(len(mappings))) if mappings else F.col("name")
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, name)"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min_by("name", rank).alias("component"))
        )
        mappings.append(mapping)
        a_relabelled = _relabel_nodes(edges, "a", mapping, salt="b")
        relabelled = _relabel_nodes(
            a_relabelled, "b", mapping, salt="before", probe=edges
        )
        edges = state.advance(relabelled.where("a != b").select("a", "b").distinct())
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components, salt="node").drop(
            "before"
        )
    return components.select("node", "component")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node of a graph that fits in a single task."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _relabel_nodes(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    salt: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its label, if any, saving the original in ``before``."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("name")
    )
    joined = salted_lookup_join(df, lookup, column, salt=salt, probe=probe)
    updates = {"before": F.col(column), column: F.coalesce("name", column)}
    return joined.withColumns(updates).drop("name")
