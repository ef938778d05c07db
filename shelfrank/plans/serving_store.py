"""Versioned store of the artifacts needed to serve requests, kept under one directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions.times import utc_week_start
from shelfrank.models.trees import InvalidRankerError, Ranker, score_candidates
from shelfrank.operators.features import RANKER_FEATURES
from shelfrank.operators.popularity import top_item_ids
from shelfrank.operators.serving import MAX_TOP_K, personal_lists
from shelfrank.sources.publication import (
    KeyedTableSpec,
    history,
    publish,
    load_publication,
)
from shelfrank.sources.schemas import CANDIDATES
from shelfrank.sources.sharded_table import ShardedTable, required_shard_levels
from shelfrank.sources.tables import empty_table
from shelfrank.streaming.requests import Release

logger = logging.getLogger(__name__)

CANDIDATES_PER_SHARD = 4_000_000


@dataclass(frozen=True)
class ServingStore:
    """Serving artifacts. All are optional, and serving degrades gracefully when any is missing.

    Precomputed ``lists`` avoid scoring at request time. A saved store has a ``version`` and is
    sharded by user, so looking up a user's list or candidates needs no full table scan.
    Setting ``candidate_count`` avoids a row count when sizing the shards.
    """

    spark: SparkSession
    candidates: DataFrame | None = None
    ranker_nodes: DataFrame | None = None
    popular_items: DataFrame | None = None
    user_factors: DataFrame | None = None
    item_factors: DataFrame | None = None
    user_features: DataFrame | None = None
    item_features: DataFrame | None = None
    lists: DataFrame | None = None
    features: Sequence[str] = RANKER_FEATURES
    candidate_count: int | None = None
    version: int = 0
    by_user: Mapping[str, ShardedTable] = field(default_factory=dict)

    def save(self, folder: str, **notes: object) -> ServingStore:
        """Publish this store as the next version in ``folder``, and return the reloaded store.

        Earlier versions are left unchanged. The previous version keeps serving until the write
        completes, and remains active if the write fails.
        """
        tables = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }
        for name, candidates_per_row in (("candidates", 1), ("lists", MAX_TOP_K)):
            if name in tables:
                num_candidates = (
                    self.candidate_count or tables[name].count() * candidates_per_row
                )
                shard_levels = required_shard_levels(
                    num_candidates, CANDIDATES_PER_SHARD
                )
                tables[name] = KeyedTableSpec(tables[name], "user_id", shard_levels)
        publication = publish(
            self.spark, folder, tables, features=list(self.features), **notes
        )
        return self.load(self.spark, folder, publication.version)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> ServingStore:
        """Load a version (default: latest) from ``folder`` with its saved schemas and features."""
        publication = load_publication(spark, folder, version)
        kwargs = {
            "version": publication.version,
            "by_user": publication.lookups,
            **publication.tables,
        }
        return cls(
            spark, features=publication.notes.get("features", RANKER_FEATURES), **kwargs
        )

    def ranker(self) -> Ranker | None:
        """Load the ranker, or log a warning and return ``None`` if it is missing or corrupt.

        Other errors propagate, so a valid ranker never falls back to retrieval order.
        """
        if self.ranker_nodes is None:
            logger.warning(
                "The store has no ranker; candidates keep their retrieval order."
            )
            return None
        try:
            return Ranker.from_table(self.ranker_nodes, self.features)
        except (InvalidRankerError, PySparkException, Py4JJavaError) as error:
            if not isinstance(
                error, InvalidRankerError
            ) and "FAILED_READ_FILE" not in str(error):
                raise
            logger.warning(
                "The ranker is unreadable; candidates keep their order. %.200s", error
            )
            return None

    def fallback_ids(self, default_items: Sequence[int] = ()) -> list[int]:
        """Return the popular item IDs, or ``default_items`` if that table is missing or empty."""
        popular_ids = (
            []
            if self.popular_items is None
            else top_item_ids(self.popular_items, MAX_TOP_K)
        )
        if not popular_ids:
            logger.warning(
                "The store has no popular items; the default list is the fallback."
            )
        return popular_ids or list(default_items)

    def personal_lists(self, users: DataFrame | None = None) -> DataFrame:
        """Return a re-ranked list per user with candidates, optionally filtered to ``users``."""
        if self.lists is not None:
            return self._rows_of("lists", users)
        if self.candidates is None:
            logger.warning("The store has no candidates; every user gets the fallback.")
            return personal_lists(
                score_candidates(empty_table(self.spark, CANDIDATES), None)
            )
        return personal_lists(
            score_candidates(self._rows_of("candidates", users), self.ranker())
        )

    def health(self) -> DataFrame:
        """Summarize the artifacts in one row, scoring all candidates to verify compatibility."""

        def count_rows(df: DataFrame | None) -> Column:
            return (
                F.lit(0).cast("long")
                if df is None
                else df.select(F.count("*")).scalar()
            )

        ranker = self.ranker()
        candidates = self.candidates
        num_trees = len(ranker.trees) if ranker else 0
        if candidates is None:
            ranker = None
            candidates = empty_table(self.spark, CANDIDATES)
        return score_candidates(candidates, ranker).agg(
            F.lit(num_trees > 0).alias("ranker_loaded"),
            F.lit(num_trees).cast("long").alias("ranker_trees"),
            F.count("*").alias("candidate_rows"),
            F.count_distinct("user_id").alias("users_in_candidate_store"),
            F.count_distinct("item_id").alias("items_in_catalog"),
            count_rows(self.popular_items).alias("popular_count"),
            count_rows(self.user_factors).alias("user_vectors"),
            count_rows(self.item_factors).alias("item_vectors"),
            F.max("pred_score").alias("max_score"),
        )

    def _rows_of(self, name: str, users: DataFrame | None) -> DataFrame:
        if users is None:
            return getattr(self, name)
        user_ids = users.select("user_id").distinct()
        scanned_df = (
            self.by_user[name].scan(users)
            if name in self.by_user
            else getattr(self, name)
        )
        return salted_lookup_join(
            scanned_df, user_ids, "user_id", "left_semi", salt=F.struct("*")
        )


class StoreWatcher:
    """Resolves which store versions serve each micro-batch of a request stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._release = lru_cache(maxsize=16)(self._load)

    def latest(self, _: DataFrame) -> list[Release]:
        """Return the latest release for all requests, or an empty list if none is published."""
        version, _ = next(history(self._spark, self._folder), (None, None))
        return [self._release(version)] if version else []

    def by_week(self, requests: DataFrame) -> list[Release]:
        """Return the release dated on the Monday of each UTC week in ``requests``, if published."""
        versions = self.versions_by_week()
        week = request_week()
        request_weeks = (
            requests.where(week.isin(*versions)).select(week).distinct().collect()
        )
        return [
            self._release(versions[w])._replace(covers=week.eqNullSafe(w))
            for (w,) in request_weeks
        ]

    def versions_by_week(self) -> dict[str, int]:
        """Map each ``release_date`` to the first version published with that date."""
        dated_versions = (
            (notes.get("release_date"), v)
            for v, notes in history(self._spark, self._folder)
        )
        return {
            release_date: version
            for release_date, version in dated_versions
            if release_date
        }

    def _load(self, version: int) -> Release:
        store = ServingStore.load(self._spark, self._folder, version)
        return Release(version, F.lit(True), store.personal_lists, store.fallback_ids())


def request_week() -> Column:
    """Return the Monday of a request's UTC week as a string in ``release_date`` format."""
    return utc_week_start(F.unix_millis("requested_at")).cast("string")
