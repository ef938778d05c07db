"""Streaming session signals computed from the click log.

Running counters are not enough as state, because events drop out of the session window as a user's
latest event time advances. Instead, the ``ticks`` column holds each user's per-millisecond event
counts within the window, which bounds the state size. State is stored in a keyed table, and each
batch reads and writes only the parts that may contain its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.skew import salted_lookup_join
from shelfrank.functions.events import CART, VIEW
from shelfrank.functions.times import MINUTE_MS
from shelfrank.operators.sessions import (
    SESSION_FEATURES,
    SESSION_MINUTES,
    signal_columns,
)
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.streaming.runner import StreamJob

_COUNT_COLUMNS = ("events", "views", "carts")
_TIMESTAMP_COUNTS_TYPE = (
    "ARRAY<STRUCT<timestamp_ms BIGINT, events BIGINT, views BIGINT, carts BIGINT>>"
)
_SIGNALS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in SESSION_FEATURES)


def session_signals(
    events: DataFrame,
    output_dir: str,
    window_minutes: int = SESSION_MINUTES,
    watermark_minutes: int | None = None,
) -> StreamJob:
    """Upsert the session signals of the users in each batch.

    By default, a late event counts if it falls within its user's window, however old that window
    is, so users are never evicted. With ``watermark_minutes``, the watermark lags the maximum event
    time of previous batches by that delay. Events older than the watermark are dropped, and a user
    is evicted once no event at or after it could share a session with their last event. As with
    Spark's built-in watermarks, a single far-future timestamp advances the watermark, so filter out
    such timestamps upstream.
    """
    window_ms = window_minutes * MINUTE_MS
    has_watermark = watermark_minutes is not None
    table = KeyedTable(
        events.sparkSession,
        f"{output_dir}/session_signals",
        f"user_id BIGINT, {_SIGNALS_SCHEMA}, ticks {_TIMESTAMP_COUNTS_TYPE}",
        keys=["user_id"],
        expires_by="ticks[0].timestamp_ms" if has_watermark else None,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        num_rows, max_event_ms = batch_df.agg(
            F.count("*"), F.max("timestamp_ms")
        ).first()
        cutoff_ms = (
            max_event_ms - watermark_minutes * MINUTE_MS - window_ms
            if has_watermark and num_rows
            else None
        )
        if has_watermark and (prev_cutoff_ms := table.horizon(batch_id)) is not None:
            batch_df = batch_df.where(
                F.col("timestamp_ms") >= prev_cutoff_ms + window_ms
            )
        # First drop events already outside their user's window in this batch, as most crawler events are.
        user_latest_df = batch_df.groupBy("user_id").agg(
            F.max("timestamp_ms").alias("latest_ms")
        )
        joined_df = salted_lookup_join(
            batch_df, user_latest_df, "user_id", "inner", salt="seq"
        )
        new_counts = joined_df.where(
            f"timestamp_ms >= latest_ms - {window_ms}"
        ).selectExpr(
            "user_id",
            "timestamp_ms",
            "1L AS events",
            f"bigint(event <=> '{VIEW}') AS views",
            f"bigint(event <=> '{CART}') AS carts",
        )
        stored_counts = table.read(before=batch_id, among=user_latest_df).select(
            "user_id", F.inline("ticks")
        )
        table.upsert(
            _aggregate_sessions(new_counts.unionByName(stored_counts), window_ms),
            batch_id,
            num_rows,
            cutoff_ms,
        )

    valid_events = events.dropna(subset=["user_id", "timestamp_ms"])
    stream_df = valid_events.select("seq", "user_id", "timestamp_ms", "event")
    return StreamJob(
        stream_df, output_dir, process_batch, lambda: table.read().drop("ticks")
    )


def _aggregate_sessions(counts_df: DataFrame, window_ms: int) -> DataFrame:
    """Compute each user's signals and per-timestamp counts for the window ending at their last event."""
    merged_df = counts_df.groupBy("user_id", "timestamp_ms").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    newest_first = F.sort_array(
        F.collect_list(F.struct("timestamp_ms", *_COUNT_COLUMNS)), asc=False
    )
    window_filter_expr = f"filter(ticks, tick -> tick.timestamp_ms >= ticks[0].timestamp_ms - {window_ms})"
    total_exprs = (
        f"aggregate(ticks, 0L, (sum, tick) -> sum + tick.{c}) AS {c}"
        for c in _COUNT_COLUMNS
    )
    span_expr = "ticks[0].timestamp_ms - element_at(ticks, -1).timestamp_ms AS span_ms"
    return (
        merged_df.groupBy("user_id")
        .agg(newest_first.alias("ticks"))
        .withColumn("ticks", F.expr(window_filter_expr))
        .selectExpr("*", span_expr, *total_exprs)
        .select("user_id", *signal_columns(), "ticks")
    )
