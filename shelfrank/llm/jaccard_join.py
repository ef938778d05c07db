"""Exact Jaccard self-join of word shingle sets, and near-duplicate removal by connected components.

1. Documents with identical shingle sets are deduplicated into one set.
2. A global shingle count filters out sets that share too few shingles to have any match.
3. Candidates are grouped by a representative token to co-locate near duplicates, and large groups
   are split into tiles. Grouping only reduces shuffle: groups sharing a signature are still joined.
4. Each tile pair runs the size-aware join and emits link counts and a spanning forest instead of
   pairs. The forests are merged into connected components.
5. If link counts are not needed, each tile is first joined with only a few tiles of a large group.
   That connects nearly all of a loosely similar group, such as templated pages, and only the
   remaining sets are then joined with all tiles.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import first_per_key, top_k
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import lookup_join, salted_lookup_join
from shelfrank.llm.columns import document_key, to_keyed_rows
from shelfrank.llm.components import connected_components, local_connected_components
from shelfrank.llm.ragged import RaggedArray, batch_slices
from shelfrank.llm.shingles import (
    HASH_BITS,
    level,
    shingle_set_identity,
    find_shared_tokens,
)
from shelfrank.llm.size_aware import (
    SizeAwareJoin,
    choose_size_boundary,
    required_overlap,
)
from shelfrank.session import shuffle_partitions

# Number of sets sampled from a large group to choose its pivot tokens by majority vote.
PANEL = 15
NEARBY_TILES = 3
_SHINGLES_PER_BATCH = 1 << 18
_SALTED_JOIN_KEYS = ["signature", "group_lane", "other_lane"]
_LINKS_SCHEMA = "set_key BIGINT, root BIGINT, links BIGINT"


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking ``shingle_words``-word shingle sets at Jaccard index >= ``percent``.

    ``count_links`` requires comparing every pair in a large, loosely similar group, which finding
    the components alone does not.

    The other settings only affect performance: ``boundary`` overrides the cost-based size threshold
    for heavy sets, and a tile holds at most about ``tile_sets`` sets or ``tile_tokens`` tokens.
    """

    shingle_words: int = 5
    percent: int = 80
    count_links: bool = True
    boundary: int | None = None
    tile_sets: int = 512
    tile_tokens: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent."
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each input row.

    ``component_id`` is the smallest id in the connected component. ``n_links``, included only with
    ``count_links``, is the number of other rows linked directly to the row. The threshold is
    inclusive. Texts that are null or have no words have no shingles and no links. Duplicate rows
    and ids are treated as separate documents, null ids sort last, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    return _assign_components(docs, settings).select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        *(["n_links"] if settings.count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns.

    Texts without words have no links, so they are all kept. Rows with the same id and text are
    deduplicated to one, and empty input returns an empty DataFrame.
    """
    memberships = _assign_components(docs, replace(settings, count_links=False))
    duplicates = materialize(
        memberships.where("document != leader").select("document").distinct()
    )
    rows = first_per_key(
        to_keyed_rows(docs), ["document"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return rows.join(duplicates, "document", "left_anti").select("row.*")


def scan_posting_lists(postings: DataFrame, bucket_size: int) -> DataFrame:
    """Self-join the materialized ``signature, group, seeks`` postings into ``group, other`` pairs.

    Each entry with ``seeks`` set is matched with the other groups that have the same signature.

    A long posting list produces far more rows than it contains, which adaptive query execution
    can't detect. Each list is therefore salted into buckets (lanes) of about ``bucket_size``
    entries, and each pair of buckets is a separate join key.
    """
    n_buckets = F.ceil(F.count("*") / bucket_size).alias("lanes")
    is_scanned = ((F.count("*") > 1) & F.max("seeks")).alias("is_scanned")
    scanned = (
        postings.groupBy("signature").agg(n_buckets, is_scanned).where("is_scanned")
    )
    entries = materialize(
        salted_lookup_join(postings, scanned, "signature", "inner", salt="group")
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "signature",
            F.col("group").alias(side),
            F.pmod(F.xxhash64("group"), "lanes").alias(f"{side}_lane"),
            F.expr("explode(sequence(0L, lanes - 1))").alias(f"{other_side}_lane"),
        ).repartition(shuffle_partitions(postings.sparkSession), *_SALTED_JOIN_KEYS)

    probe_df = salt_and_replicate(entries.where("seeks"), "group", "other")
    index_df = salt_and_replicate(entries, "other", "group").hint("merge")
    return (
        probe_df.join(index_df, _SALTED_JOIN_KEYS)
        .where("group != other")
        .select("group", "other")
    )


def _assign_components(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return ``document, size, leader, n_links`` per row; ``leader`` is the component's min key."""
    identity = F.inline(F.array(shingle_set_identity(settings.shingle_words)))
    rows = materialize(docs.select(document_key(), identity))
    sets = materialize(
        rows.where("size > 0")
        .groupBy("set_key", "size")
        .agg(F.count("*").alias("copies"), F.min("document").alias("first"))
    )
    links = materialize(
        _link_similar_sets(_select_candidate_sets(docs, sets, settings), settings)
    )

    components = connected_components(links.selectExpr("set_key AS a", "root AS b"))
    degrees = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    set_components = components.withColumnRenamed("node", "set_key").join(
        degrees, "set_key"
    )
    members = materialize(
        sets.join(set_components, "set_key", "left")
        .selectExpr(
            "set_key",
            "first",
            "coalesce(component, set_key) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        .where("n_links > 0")
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    members_with_leader = salted_lookup_join(
        members, leaders, "component", salt="set_key"
    )
    return salted_lookup_join(
        rows, members_with_leader, "set_key", salt="document"
    ).selectExpr(
        "document",
        "size",
        "coalesce(leader, document) AS leader",
        "nvl(n_links, 0) AS n_links",
    )


def _select_candidate_sets(
    docs: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return ``set_key, size, copies, tokens, group`` for sets sharing enough tokens to match."""
    n_postings = sets.agg(F.sum("size")).first()[0] or 0
    tokens = find_shared_tokens(docs, settings.shingle_words, n_postings)
    has_min_overlap = F.size("tokens") >= required_overlap(
        F.col("size"), settings.percent
    )
    candidates = tokens.join(sets.drop("first"), "set_key").where(has_min_overlap)
    # Tokens far more frequent than a set's median are boilerplate shared by unrelated sets.
    typical_tokens = F.filter(
        "tokens", lambda token: F.abs(level(token) - _median_level()) <= 1
    )
    group = F.array_min(
        F.transform(typical_tokens, lambda token: token % (1 << HASH_BITS))
    )
    return materialize(candidates.withColumn("group", group))


def _median_level() -> Column:
    return level(F.get("tokens", F.shiftright(F.size("tokens"), 1)))


def _link_similar_sets(candidates: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return edges from each ``set_key`` to a connected ``root``; ``links`` sums to its degree."""
    boundary = settings.boundary
    if boundary is None:
        boundary = choose_size_boundary(
            candidates, settings.percent, settings.tile_sets
        )
    join = SizeAwareJoin(settings.percent, boundary)
    tiling = _Tiling(_split_out_cliques(candidates, settings), join, settings)
    large_pairs = tiling.group_pairs.where(F.col("other_parts") > NEARBY_TILES)
    if settings.count_links or large_pairs.isEmpty():
        return tiling.links(_plan_tile_pairs(tiling.group_pairs))

    nearby_links = materialize(
        tiling.links(_plan_tile_pairs(tiling.group_pairs, NEARBY_TILES))
    )
    truncated_pairs = tiling.group_pairs.where(F.col("parts") > NEARBY_TILES)
    endpoints = truncated_pairs.selectExpr(
        "explode(array(group, other)) AS group", "parts", "group AS large"
    )
    anchors = endpoints.groupBy("group").agg(
        F.expr("max(struct(parts, large)).large AS anchor")
    )
    pending_sets = salted_lookup_join(
        tiling.sets, anchors, "group", "inner", salt="set_key"
    )
    second_pass = _Tiling(
        _split_out_large_components(pending_sets, nearby_links, settings),
        join,
        settings,
    )
    return nearby_links.union(
        second_pass.links(_plan_tile_pairs(second_pass.group_pairs))
    )


class _Tiling:
    """Groups of sets, each split into ``parts`` tiles. A negative id marks a connected group.

    ``group_pairs`` holds the pairs of groups to join, with ``other`` the one with fewer tiles.
    """

    def __init__(
        self, sets: DataFrame, join: SizeAwareJoin, settings: JaccardSettings
    ) -> None:
        self.sets, self._join = sets, join
        self._groups = materialize(
            sets.groupBy("group").agg(
                _required_tile_count(settings).alias("parts"),
                F.min("set_key").alias("root"),
                F.sum("copies").alias("documents"),
            )
        )
        tile_counts = self._groups.select("group", "parts")
        unconnected = self._groups.where("group >= 0")
        pairs = _find_candidate_group_pairs(sets, join, settings.tile_sets)
        pairs = lookup_join(
            pairs.union(unconnected.select("group", "group")), tile_counts, "group"
        )
        pairs = lookup_join(pairs, tile_counts.toDF("other", "other_parts"), "other")
        sorted_pair = (
            "sort_array(array(array(parts, group), array(other_parts, other)), false)"
        )
        names = ("parts", "group", "other_parts", "other")
        select_exprs = (
            f"flatten({sorted_pair})[{i}] AS {name}" for i, name in enumerate(names)
        )
        self.group_pairs = materialize(pairs.selectExpr(*select_exprs))

    def links(self, tile_pairs: DataFrame) -> DataFrame:
        """Return the links found by joining ``tile_pairs``, plus those within connected groups."""
        grouped = salted_lookup_join(
            self.sets, self._groups, "group", "inner", salt="set_key"
        )
        member = F.struct("set_key", "size", "copies", "tokens")
        tiles = (
            grouped.withColumn("tile", F.xxhash64("group", F.pmod("set_key", "parts")))
            .repartition("tile")
            .groupBy("tile")
            .agg(F.collect_list(member).alias("sets"))
        )
        tile_pairs = lookup_join(tile_pairs, tiles.toDF("guest", "guests"), "guest")
        tile_pairs = lookup_join(
            tile_pairs, tiles.toDF("host", "hosts"), "host", "inner"
        )
        joined = tile_pairs.where("alone OR guests IS NOT NULL").select(
            "hosts", "guests"
        )
        connected = grouped.where("group < 0").selectExpr(
            "set_key", "root", "documents - copies"
        )
        return joined.mapInArrow(partial(_join_tiles, self._join), _LINKS_SCHEMA).union(
            connected
        )


def _required_tile_count(settings: JaccardSettings) -> Column:
    tiles_by_tokens = F.sum(F.size("tokens")) / settings.tile_tokens
    return F.ceil(F.greatest(F.count("*") / settings.tile_sets, tiles_by_tokens))


def _split_out_large_components(
    sets: DataFrame, links: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Assign a negative group id to each connected component of ``links`` larger than a tile.

    The remaining sets with the same large ``anchor`` group are pooled into groups of about one
    tile, so a large component is joined with a few full tiles instead of many nearly empty ones.
    """
    components = connected_components(links.selectExpr("set_key AS a", "root AS b"))
    large_components = (
        components.groupBy("component")
        .count()
        .where(F.col("count") > settings.tile_sets)
    )
    core_nodes = salted_lookup_join(
        components, large_components, "component", "left_semi", salt="node"
    )
    assigned = sets.join(
        materialize(core_nodes.withColumnRenamed("node", "set_key")), "set_key", "left"
    )
    is_unassigned = F.isnull("component") & (F.col("group") >= 0)
    pool_counts = (
        assigned.where(is_unassigned)
        .groupBy("anchor")
        .agg(_required_tile_count(settings).alias("pools"))
    )
    pool_id = F.shiftrightunsigned(
        F.xxhash64("anchor", F.pmod(F.xxhash64("group"), "pools")), 1
    )
    core_id = -1 - F.shiftrightunsigned("component", 1)
    group = F.coalesce(core_id, F.when(is_unassigned, pool_id), "group")
    pooled = salted_lookup_join(
        assigned, pool_counts, "anchor", salt="set_key", probe=sets
    )
    return materialize(
        pooled.withColumn("group", group).drop("component", "anchor", "pools")
    )


def _split_out_cliques(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign a negative group id to each large group's core, a clique of mutually linked sets.

    Jaccard distance is a metric, so by the triangle inequality, sets within half the maximum
    distance of a pivot match each other and need no comparison. This keeps the work linear for a
    huge group of near duplicates. The pivot is a majority vote over a sample of the group; the
    result is exact for any pivot.
    """
    is_frequent = F.pow(2.0, _median_level() + 1) > settings.tile_sets
    frequent_sets = sets.where(is_frequent)
    sample = top_k(frequent_sets, ["group"], ["set_key"], PANEL)
    votes = sample.select("group", F.explode("tokens").alias("token")).groupBy(
        "group", "token"
    )
    majority_tokens = votes.count().where(2 * F.col("count") > PANEL)
    pivots = majority_tokens.groupBy("group").agg(
        F.collect_list("token").alias("pivot")
    )
    overlap = F.array_size(F.array_intersect("tokens", "pivot"))
    union_size = F.col("size") + F.array_size("pivot") - overlap
    is_core = 200 * overlap.cast("long") >= (100 + settings.percent) * union_size
    group = F.when(is_core, -1 - F.col("group")).otherwise(F.col("group"))
    regrouped = salted_lookup_join(
        frequent_sets, pivots, "group", salt="set_key"
    ).withColumn("group", group)
    return sets.where(~is_frequent).unionByName(materialize(regrouped.drop("pivot")))


def _find_candidate_group_pairs(
    sets: DataFrame, join: SizeAwareJoin, bucket_size: int
) -> DataFrame:
    """Return the pairs ``group < other`` where one group probes for a signature the other has."""
    signatures = sets.select("group", "size", "tokens").mapInArrow(
        partial(_generate_group_signatures, join),
        "signature BIGINT, group BIGINT, seeks BOOLEAN",
    )
    postings = materialize(
        signatures.groupBy("signature", "group").agg(F.max("seeks").alias("seeks"))
    )
    matches = scan_posting_lists(postings, bucket_size)
    pairs = matches.selectExpr("least(group, other)", "greatest(group, other)")
    return pairs.toDF("group", "other").distinct()


def _plan_tile_pairs(group_pairs: DataFrame, max_hosts: int | None = None) -> DataFrame:
    """Return the ``host, guest`` tile pairs to join: all, or up to ``max_hosts`` per guest.

    Guests are the tiles of the smaller group, so a few sets paired with a huge group produce only
    a few tile pairs. Each group starts at its own host offset. ``alone`` marks a host's self-join.
    """
    guests = group_pairs.selectExpr(
        "*", "explode(sequence(0L, other_parts - 1)) AS other_part"
    )
    num_partitions = shuffle_partitions(guests.sparkSession)
    guests = guests.repartition(num_partitions, "group", "other", "other_part")
    host_parts = "sequence(if(group = other, other_part, 0L), parts - 1)"
    if max_hosts:
        start = "other_part + if(group = other, 0L, pmod(xxhash64(other), parts))"
        next_parts = (
            f"transform(sequence(0, {max_hosts - 1}), step -> ({start} + step) % parts)"
        )
        host_parts = f"if(parts > {max_hosts}, {next_parts}, {host_parts})"
    hosts = f"explode({host_parts}) AS part"
    # Self-joins use a nonexistent guest id instead of null, which would be a hot key.
    return guests.selectExpr("*", hosts).selectExpr(
        "group = other AND part = other_part AS alone",
        "xxhash64(group, part) AS host",
        "xxhash64(other, if(alone, -1 - part, other_part)) AS guest",
    )


def _generate_group_signatures(
    join: SizeAwareJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(np.asarray(batch["size"]), _SHINGLES_PER_BATCH):
            groups, sizes, tokens = batch[row_slice].columns
            set_indices, values, is_probe = join.signatures(
                RaggedArray.from_arrow(tokens), np.asarray(sizes)
            )
            signatures = pa.table(
                {
                    "signature": values.view(np.int64),
                    "group": groups.take(set_indices),
                    "seeks": is_probe,
                }
            )
            distinct = signatures.group_by(
                signatures.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.to_batches()


def _join_tiles(
    join: SizeAwareJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _join_tile_pair(join, hosts, guests)
            for hosts, guests in zip(*batch.columns)
        ]
        yield pa.record_batch(
            [*map(np.concatenate, zip(*results))], ["set_key", "root", "links"]
        )


def _join_tile_pair(
    join: SizeAwareJoin, hosts: pa.ListScalar, guests: pa.ListScalar
) -> tuple:
    sets = pa.concat_arrays([tile.values for tile in (hosts, guests) if tile.is_valid])
    keys, sizes, copies = (
        np.asarray(sets.field(name)) for name in ("set_key", "size", "copies")
    )
    left, right = join.links(
        RaggedArray.from_arrow(sets.field("tokens")), sizes, len(hosts)
    )
    degrees = np.zeros(len(keys), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    sorted_keys, ranks = np.unique(keys, return_inverse=True)
    roots = sorted_keys[
        local_connected_components(len(keys), ranks[left], ranks[right])[ranks]
    ]
    return keys[degrees > 0], roots[degrees > 0], degrees[degrees > 0]
