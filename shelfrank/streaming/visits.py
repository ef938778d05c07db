"""Sessionize the streaming click log into per-user visits separated by an inactivity gap.

A visit stays open while the log's maximum event time is within one gap of its end. Only open visits
are kept as active state; closed visits move to an archive, which a batch reads only for users with
late events. A late event can extend, merge or reopen archived visits, so none is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.functions.events import funnel_counts
from shelfrank.functions.numeric import floor_div
from shelfrank.functions.times import MINUTE_MS, epoch_ms_to_timestamp
from shelfrank.operators.sessions import SESSION_MINUTES
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.streaming.runner import StreamJob

_COUNT_COLUMNS = ("event_count", "view_count", "cart_count", "transaction_count")
_VISIT_KEY = ["user_id", "start_ms"]
_COLUMNS = [*_VISIT_KEY, "end_ms", *_COUNT_COLUMNS]
_VISITS_SCHEMA = ", ".join(f"{name} BIGINT" for name in _COLUMNS)


def visits(
    events: DataFrame, output_dir: str, gap_minutes: int = SESSION_MINUTES
) -> StreamJob:
    """Maintain each user's visits. Inactivity longer than ``gap_minutes`` ends a visit."""
    spark = events.sparkSession
    gap_ms = gap_minutes * MINUTE_MS
    open_table = KeyedTable(
        spark,
        f"{output_dir}/open_visits",
        _VISITS_SCHEMA,
        ["user_id"],
        expires_by="end_ms",
    )
    archive_table = KeyedTable(
        spark,
        f"{output_dir}/closed_visits",
        f"{_VISITS_SCHEMA}, superseded BOOLEAN",
        keys=_VISIT_KEY,
        located_by=["user_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_visits = materialize(_aggregate_partial_visits(batch_df, gap_ms))
        (max_event_ms,) = partial_visits.agg(F.max("end_ms")).first()
        if max_event_ms is None:
            return
        prev_cutoff_ms = open_table.horizon(batch_id)
        cutoff_ms = max({max_event_ms - gap_ms, prev_cutoff_ms} - {None})

        late_ranges = _get_late_event_ranges(partial_visits, prev_cutoff_ms, gap_ms)
        candidates_df = archive_table.read(batch_id, among=late_ranges).join(
            late_ranges, "user_id"
        )
        overlapping_df = candidates_df.where(
            "NOT superseded AND end_ms >= first_ms AND start_ms <= last_ms"
        )
        affected_df = overlapping_df.select(_COLUMNS)
        merged_df = materialize(
            _merge_sessions(
                partial_visits.union(affected_df).union(open_table.read(batch_id)),
                gap_ms,
            )
        )
        is_closed = F.col("end_ms") < cutoff_ms
        num_closed, num_open = merged_df.agg(
            F.count_if(is_closed), F.count_if(~is_closed)
        ).first()

        closed_df = merged_df.where(is_closed).withColumn("superseded", F.lit(False))
        tombstones = affected_df.join(closed_df, _VISIT_KEY, "left_anti").withColumn(
            "superseded", F.lit(True)
        )
        archive_table.upsert(
            closed_df.unionByName(tombstones), batch_id, num_closed + num_open
        )
        open_table.upsert(merged_df.where(~is_closed), batch_id, num_open, cutoff_ms)

    def read_visits() -> DataFrame:
        # The open visits table is written last, so its batches are committed in both tables.
        next_batch_id = open_table.next_batch_id()
        closed_df = (
            archive_table.read(next_batch_id)
            .where("NOT superseded")
            .select(*_COLUMNS, F.lit(True))
        )
        visits_df = (
            open_table.read(next_batch_id)
            .select(*_COLUMNS, F.lit(False).alias("is_closed"))
            .union(closed_df)
        )
        time_cols = (
            epoch_ms_to_timestamp(F.col(f"{bound}_ms")).alias(f"visit_{bound}")
            for bound in ("start", "end")
        )
        return visits_df.select("user_id", *time_cols, *_COUNT_COLUMNS, "is_closed")

    valid_events = events.dropna(subset=["user_id", "timestamp_ms"])
    return StreamJob(
        valid_events.select("user_id", "timestamp_ms", "event"),
        output_dir,
        process_batch,
        read_visits,
    )


def _aggregate_partial_visits(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of ``gap_ms``.

    Events in one bucket always belong to the same visit. The number of partial visits per user is
    bounded by the time span rather than the event count, which limits skew from crawlers.
    """
    buckets = events.groupBy("user_id", floor_div(F.col("timestamp_ms"), gap_ms))
    time_aggs = F.min("timestamp_ms").alias("start_ms"), F.max("timestamp_ms").alias(
        "end_ms"
    )
    count_aggs = F.count("*").alias(_COUNT_COLUMNS[0]), *funnel_counts(
        *_COUNT_COLUMNS[1:]
    )
    return buckets.agg(*time_aggs, *count_aggs).select(_COLUMNS)


def _get_late_event_ranges(
    partial_visits: DataFrame, cutoff_ms: int | None, gap_ms: int
) -> DataFrame:
    """Return the time range, per user, in which late events could merge with a closed visit."""
    late_df = partial_visits.where(F.col("start_ms") - gap_ms < F.lit(cutoff_ms))
    return late_df.groupBy("user_id").agg(
        (F.min("start_ms") - gap_ms).alias("first_ms"),
        (F.max("end_ms") + gap_ms).alias("last_ms"),
    )


def _merge_sessions(visits_df: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each user's partial and existing visits that overlap or are at most ``gap_ms`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ms", "end_ms")
    prev_end_ms = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_start = F.when(
        prev_end_ms.isNull() | (F.col("start_ms") - gap_ms > prev_end_ms),
        F.col("start_ms"),
    )
    return (
        visits_df.withColumn("opening", visit_start)
        .withColumn("start_ms", F.max("opening").over(user_window))
        .groupBy(_VISIT_KEY)
        .agg(
            F.max("end_ms").alias("end_ms"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
