"""Clickstream cleaning: deduplication, bot filtering, weighting and the train/test time split."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import first_per_key
from shelfrank.core.quantiles import order_statistic
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import hot_keys, repartition_by_size, salted_lookup_join
from shelfrank.functions.events import EVENT_WEIGHTS, event_weight
from shelfrank.functions.times import epoch_ms_to_timestamp
from shelfrank.settings import CleaningSettings

EVENT_KEY = ("user_id", "timestamp_ms", "item_id")
CLEAN_EVENTS_SCHEMA = (
    "seq BIGINT, user_id BIGINT, item_id BIGINT, timestamp_ms BIGINT, datetime TIMESTAMP, "
    "event STRING, transactionid BIGINT, event_weight DOUBLE"
)


def normalize_events(raw_events: DataFrame) -> DataFrame:
    """Rename the raw id columns to the standard ``user_id`` and ``item_id``."""
    return raw_events.withColumnsRenamed({"visitorid": "user_id", "itemid": "item_id"})


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Drop events with a null user, item or timestamp."""
    return events.where(" AND ".join(f"{column} IS NOT NULL" for column in EVENT_KEY))


def weight_events(
    events: DataFrame, weights: Mapping[str, float] = EVENT_WEIGHTS
) -> DataFrame:
    """Project to the clean schema, adding ``datetime`` and a weight (null for unknown types)."""
    return events.select(
        "seq",
        "user_id",
        "item_id",
        "timestamp_ms",
        epoch_ms_to_timestamp(F.col("timestamp_ms")).alias("datetime"),
        "event",
        "transactionid",
        event_weight(weights).alias("event_weight"),
    )


def dedup_events(events: DataFrame, order_by: str = "seq") -> DataFrame:
    """Keep the first record per user, item and timestamp, regardless of event type."""
    return first_per_key(events, EVENT_KEY, [order_by])


def filter_user_activity(
    events: DataFrame, min_events: int, max_events: int
) -> DataFrame:
    """Drop the events of users with too few events to carry signal, or too many (bots)."""
    counts = events.groupBy("user_id").count()
    active_users = counts.where(F.col("count").between(min_events, max_events))
    return salted_lookup_join(events, active_users, "user_id", "left_semi", salt="seq")


def get_active_user_events(
    events: DataFrame, min_events: int, max_events: int
) -> DataFrame:
    """Return complete, deduplicated events of active users, with each user's ``first_seen_ms``.

    Deduplication, the activity filter and ``first_seen_ms`` share one shuffle by user. The rows
    match :func:`dedup_events` followed by :func:`filter_user_activity`, which each need a shuffle.
    """
    prefiltered = _prefilter_hot_users(filter_complete_events(events), max_events)
    events = repartition_by_size(prefiltered, events.count(), "user_id")
    user_window = "PARTITION BY user_id"
    ordered_window = f"{user_window} ORDER BY timestamp_ms, item_id, seq"
    matches_previous = (
        f"{name} <=> lag({name}) OVER ({ordered_window})" for name in EVENT_KEY[1:]
    )
    return (
        events.selectExpr("*", f"{' AND '.join(matches_previous)} AS is_repeat")
        .where("NOT is_repeat")
        .selectExpr(
            *events.columns,
            f"min(timestamp_ms) OVER ({user_window}) AS first_seen_ms",
            f"count(*) OVER ({user_window}) AS activity",
        )
        .where(f"activity BETWEEN {min_events} AND {max_events}")
        .drop("activity")
    )


def _prefilter_hot_users(events: DataFrame, max_events: int) -> DataFrame:
    """Drop or deduplicate the few hot users up front, shuffling on the full key to avoid skew.

    A hot user is either a bot, which the activity filter would remove anyway, or has many
    duplicates of a few events and is no longer hot after deduplication.
    """
    user_col = F.col("user_id")
    hot_ids = hot_keys(events, "user_id")
    if not hot_ids:
        return events
    counts = (
        events.where(user_col.isin(hot_ids))
        .select(*EVENT_KEY)
        .distinct()
        .groupBy("user_id")
        .count()
    )
    non_bot_ids = [
        user_id for user_id, count in counts.collect() if count <= max_events
    ]
    return events.where(~user_col.isin(hot_ids)).union(
        dedup_events(events.where(user_col.isin(non_bot_ids)))
    )


def compute_time_cutoff(events: DataFrame, train_share: float) -> int | None:
    """Return the exact ``train_share`` quantile of event time. Ties fall on the test side."""
    return order_statistic(
        events, "timestamp_ms", lambda count: int(count * train_share)
    )


@dataclass(frozen=True)
class TimeSplit:
    """The materialized output of :func:`get_active_user_events` and the train/test cutoff."""

    active: DataFrame
    cutoff_ms: int | None
    weights: Mapping[str, float]

    @cached_property
    def is_train(self) -> Column:
        """Whether the event precedes the cutoff."""
        return F.col("timestamp_ms") < F.lit(self.cutoff_ms)

    @cached_property
    def is_warm(self) -> Column:
        """Whether the event's user has training events. Cold-start users cannot be evaluated."""
        return F.col("first_seen_ms") < F.lit(self.cutoff_ms)

    @cached_property
    def train(self) -> DataFrame:
        """Weighted events before the cutoff."""
        return weight_events(self.active.where(self.is_train), self.weights)

    @cached_property
    def test(self) -> DataFrame:
        """Weighted events of warm users at or after the cutoff. Cold-start items are kept."""
        return weight_events(
            self.active.where(~self.is_train & self.is_warm), self.weights
        )


def chronological_split(events: DataFrame, settings: CleaningSettings) -> TimeSplit:
    """Clean normalized events and split them by time, so models are evaluated on later data."""
    active = materialize(
        get_active_user_events(events, settings.min_events, settings.max_events)
    )
    return TimeSplit(
        active,
        compute_time_cutoff(active, settings.train_share),
        settings.event_weights,
    )
