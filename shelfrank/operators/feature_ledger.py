"""User and item features maintained incrementally from new events only.

A user is active only while their event count is within the activity limits, so one new event can
add or remove their entire history. The store therefore keeps per-item aggregates for each user
(``pairs``), a list bounded by the upper limit. Each step reads these lists for the affected users,
retracts the old values from the item totals and adds the new ones.

An item's latest timestamp cannot be retracted by subtraction, so each item also tracks its most
recent users (``witnesses``). It is recomputed from all users only if all of those are retracted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.ordering import score_desc_order, top_k
from shelfrank.core.scratch import materialize, scratch_scope
from shelfrank.core.skew import MAX_PARTITION_ROWS, salted_lookup_join
from shelfrank.functions.events import event_weight, funnel_counts, rate_per_view
from shelfrank.functions.times import DAY_MS
from shelfrank.operators import popularity
from shelfrank.operators.features import ITEM_FEATURES, USER_FEATURES, attach_categories
from shelfrank.session import run_concurrently, task_count
from shelfrank.settings import CleaningSettings
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.sharded_table import hash_range

MAX_RECENT_USERS = 8

_MIN_TASK_EVENTS = 10_000
_PAIR_KEY = ["user_id", "item_id"]
_FUNNEL_COLUMNS = ("total_events", "views", "cart_adds", "transactions")
_SUM_COLUMNS = (*_FUNNEL_COLUMNS, "event_weight")
_AGGREGATE_FIELDS = ", ".join(
    [
        *(f"{name} BIGINT" for name in _FUNNEL_COLUMNS),
        "event_weight DOUBLE, last_ms BIGINT",
    ]
)
_USERS_SCHEMA = f"user_id BIGINT, activity BIGINT, {_AGGREGATE_FIELDS}, pairs ARRAY<STRUCT<item_id BIGINT, {_AGGREGATE_FIELDS}>>"
# ``unlisted_ms`` is an upper bound on the item's event times for users not in ``witnesses``.
_ITEMS_SCHEMA = f"""item_id BIGINT, {_AGGREGATE_FIELDS}, unique_users BIGINT, unlisted_ms BIGINT,
    witnesses ARRAY<STRUCT<user_id BIGINT, last_ms BIGINT>>"""
# Per-field SQL that merges the ``old`` and ``new`` aggregate structs; either may be null.
_MERGE_SUM_EXPRS = {
    name: f"coalesce(old.{name}, 0) + coalesce(new.{name}, 0)" for name in _SUM_COLUMNS
}
_MERGE_SUM_EXPRS["last_ms"] = "greatest(old.last_ms, new.last_ms)"


@dataclass(frozen=True)
class FeatureTotals:
    """Snapshot of the aggregates for active users and their items after a step."""

    users: DataFrame
    items: DataFrame

    def user_features(self) -> DataFrame:
        """Return features matching the batch :func:`~shelfrank.operators.features.user_features`."""
        features = self.users.select("user_id", *_FUNNEL_COLUMNS, self._days_idle)
        return features.toDF("user_id", *USER_FEATURES)

    def item_features(self, properties: DataFrame | None = None) -> DataFrame:
        """Return features matching the batch :func:`~shelfrank.operators.features.item_features`."""
        conversion_rate = rate_per_view("transactions", "views")
        features = self.items.select(
            "item_id",
            *_FUNNEL_COLUMNS,
            "unique_users",
            conversion_rate,
            self._days_idle,
        )
        return attach_categories(features.toDF("item_id", *ITEM_FEATURES), properties)

    def popular_items(self) -> DataFrame:
        """Return the popularity ranking computed from the item aggregates."""
        return popularity.popular_items(self.items)

    @cached_property
    def _days_idle(self) -> Column:
        (latest_ms,) = self.items.agg(F.max("last_ms")).first()
        return (F.lit(latest_ms) - F.col("last_ms")) / DAY_MS


class IncrementalFeatureStore:
    """Running user and item aggregates stored under ``path`` and updated in numbered steps."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: CleaningSettings = CleaningSettings(),
    ) -> None:
        self._spark, self._settings = spark, settings
        self._users = KeyedTable(spark, f"{path}/users", _USERS_SCHEMA, ["user_id"])
        self._items = KeyedTable(spark, f"{path}/items", _ITEMS_SCHEMA, ["item_id"])

    def advance(self, events: DataFrame, step: int) -> FeatureTotals:
        """Apply materialized, complete ``events``, already deduplicated within and across steps.

        Steps start at 0. The latest step can be retried, and restarts from the prior step's state.
        """
        if step > self._items.next_batch_id():
            raise ValueError(f"The ledger lacks the steps before step {step}.")
        with scratch_scope(self._spark):
            users = materialize(self._touched_users(events, step))
            _, items = run_concurrently(
                self._spark,
                lambda: self._users.upsert(
                    users, step, users.count(), in_ranges=step == 0
                ),
                lambda: materialize(self._touched_items(users, step)),
            )
            is_stale = F.expr(
                "unique_users > 0 AND (last_ms IS NULL OR last_ms < unlisted_ms)"
            )
            item_count, stale_count = items.agg(
                F.count("*"), F.count_if(is_stale)
            ).first()
            if stale_count:
                items = self._with_new_witnesses(items, is_stale, step)
            self._items.upsert(items, step, item_count)
        active_items = self._items.read(step + 1).where("unique_users > 0")
        return FeatureTotals(self._plausible_users(step), active_items)

    def _touched_users(self, events: DataFrame, step: int) -> DataFrame:
        """Return updated rows for the users in ``events``. Pairs are not kept for bots.

        Previously active users also get ``touched`` (this step's item ids) and ``retracted`` pairs.
        """
        event_counts = materialize(events.groupBy("user_id").count())
        old_totals = F.struct(*_SUM_COLUMNS, "last_ms").alias("old")
        existing_users = self._users.read(step, among=event_counts).select(
            "user_id",
            "activity",
            self._is_plausible().alias("counted"),
            old_totals,
            "pairs",
        )
        users = self._new_pairs(events, event_counts).join(
            existing_users, "user_id", "left"
        )
        users = users.withColumn("activity", F.zeroifnull("activity") + F.col("count"))
        is_human = F.col("activity") <= self._settings.max_events
        was_active = F.col("counted")
        replaced_pairs = F.expr(
            "filter(pairs, pair -> array_contains(added.item_id, pair.item_id))"
        )
        return users.select(
            "user_id",
            "activity",
            F.when(is_human, _merge_pairs()).alias("pairs"),
            F.when(was_active, F.col("added.item_id")).alias("touched"),
            F.when(was_active & is_human, replaced_pairs)
            .when(was_active, F.col("pairs"))
            .alias("retracted"),
            *(
                F.when(is_human, F.expr(sql)).alias(name)
                for name, sql in _MERGE_SUM_EXPRS.items()
            ),
        )

    def _new_pairs(self, events: DataFrame, event_counts: DataFrame) -> DataFrame:
        """Aggregate each user's events into ``count``, totals (``new``) and pairs (``added``).

        Users above the activity limit only get a count. All other events go through one shuffle,
        which also partitions them to match the stored table's layout.
        """
        bots = materialize(
            event_counts.where(F.col("count") > self._settings.max_events)
        )
        salt_col = F.struct("item_id", "timestamp_ms")
        num_partitions = task_count(
            self._spark, events.count(), _MIN_TASK_EVENTS, MAX_PARTITION_ROWS
        )
        return (
            salted_lookup_join(events, bots, "user_id", "left_anti", salt=salt_col)
            .withColumn("hash_range", hash_range(["user_id"], num_partitions))
            .repartitionById(num_partitions, "hash_range")
            .groupBy("hash_range", *_PAIR_KEY)
            .agg(
                F.count("*").alias("count"),
                F.count("event").alias(_FUNNEL_COLUMNS[0]),
                *funnel_counts(*_FUNNEL_COLUMNS[1:]),
                F.sum(event_weight(self._settings.event_weights, 0.0)).alias(
                    "event_weight"
                ),
                F.max("timestamp_ms").alias("last_ms"),
            )
            .groupBy("user_id", "hash_range")
            .agg(
                F.sum("count").alias("count"),
                F.struct(*_aggregate_columns()).alias("new"),
                F.collect_list(F.struct("item_id", *_SUM_COLUMNS, "last_ms")).alias(
                    "added"
                ),
            )
            .unionByName(bots, allowMissingColumns=True)
        )

    def _touched_items(self, users: DataFrame, step: int) -> DataFrame:
        """Return updated rows for the items affected by changes to these users' pairs."""
        retractions = users.select(
            "user_id", F.inline("retracted"), F.lit(1).alias("unique_users")
        )
        additions = (
            users.where(self._is_plausible())
            .select(
                "user_id", F.inline("pairs"), F.lit(1).alias("unique_users"), "touched"
            )
            .where("touched IS NULL OR array_contains(touched, item_id)")
        )
        sum_cols = [*_SUM_COLUMNS, "unique_users"]
        negative_deltas = retractions.select(
            "item_id", *(-F.col(name) for name in sum_cols)
        )
        deltas = additions.select("item_id", *sum_cols).union(negative_deltas)

        existing_items = materialize(
            self._items.read(step, among=deltas.select("item_id").distinct())
        )
        combined = deltas.union(existing_items.select("item_id", *sum_cols))
        totals = combined.groupBy("item_id").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        recent_pairs = additions.select(*_PAIR_KEY, "last_ms")
        if step > 0:
            tracked_pairs = existing_items.select("item_id", F.inline("witnesses"))
            recent_pairs = recent_pairs.unionByName(
                tracked_pairs.join(retractions, _PAIR_KEY, "left_anti")
            )
        return (
            totals.join(_recent_users_by_item(recent_pairs), "item_id", "left")
            .join(
                existing_items.selectExpr("item_id", "unlisted_ms AS earlier_ms"),
                "item_id",
                "left",
            )
            .withColumn("unlisted_ms", F.greatest("unlisted_ms", "earlier_ms"))
            .drop("earlier_ms")
        )

    def _with_new_witnesses(
        self, items: DataFrame, is_stale: Column, step: int
    ) -> DataFrame:
        stale_items = items.where(is_stale).drop("last_ms", "unlisted_ms", "witnesses")
        pairs = self._plausible_users(step).select("user_id", F.inline("pairs"))
        matched_pairs = salted_lookup_join(
            pairs, stale_items, "item_id", "left_semi", salt="user_id"
        )
        valid_items = items.where(~is_stale.eqNullSafe(True))
        return valid_items.unionByName(
            stale_items.join(_recent_users_by_item(matched_pairs), "item_id")
        )

    def _plausible_users(self, step: int) -> DataFrame:
        return self._users.read(step + 1).where(self._is_plausible())

    def _is_plausible(self) -> Column:
        return F.col("activity").between(
            self._settings.min_events, self._settings.max_events
        )


def _aggregate_columns() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("last_ms").alias("last_ms"),
    ]


def _merge_pairs() -> Column:
    """Merge a user's stored ``pairs`` with the ``added`` ones into one aggregate per item."""
    old_map, new_map = (
        f"map_from_arrays({name}.item_id, {name})" for name in ("pairs", "added")
    )
    fields = ", ".join(f"{sql} AS {name}" for name, sql in _MERGE_SUM_EXPRS.items())
    merged = f"map_zip_with({old_map}, {new_map}, (item, old, new) -> struct(item AS item_id, {fields}))"
    return F.expr(f"if(pairs IS NULL, added, map_values({merged}))")


def _recent_users_by_item(pairs: DataFrame) -> DataFrame:
    """Return each item's most recent users, its latest timestamp, and that of its other users."""
    projected = pairs.select(*_PAIR_KEY, "last_ms")
    ranked = top_k(
        projected,
        ["item_id"],
        score_desc_order("last_ms", "user_id"),
        MAX_RECENT_USERS + 1,
    )
    is_tracked = F.col("rank") <= MAX_RECENT_USERS
    return ranked.groupBy("item_id").agg(
        F.max("last_ms").alias("last_ms"),
        F.max(F.when(~is_tracked, F.col("last_ms"))).alias("unlisted_ms"),
        F.collect_list(F.when(is_tracked, F.struct("user_id", "last_ms"))).alias(
            "witnesses"
        ),
    )
