"""Streaming jobs over the click log: clean event ingestion and real-time item counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import event_weight, funnel_counts, rate_per_view
from shelfrank.functions.times import epoch_ms_to_timestamp
from shelfrank.operators import cleaning
from shelfrank.sources.journal import TimePartitionedLog
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.tables import stage_table
from shelfrank.streaming.runner import StreamJob


def ingest_events(events: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate and append complete events with their weights, and quarantine incomplete rows.

    Deduplication keeps the row with the lowest ``seq`` from the earliest batch containing the event.
    """
    event_log = TimePartitionedLog(
        events.sparkSession,
        f"{output_dir}/clean_events",
        cleaning.CLEAN_EVENTS_SCHEMA,
        keys=cleaning.EVENT_KEY,
        time_ms="timestamp_ms",
    )
    reject_reason = F.coalesce(
        *(F.when(F.isnull(key), f"missing_{key}") for key in cleaning.EVENT_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.withColumn("reject_reason", reject_reason).where(
            "reject_reason IS NOT NULL"
        )
        stage_table(rejected_df, f"{output_dir}/quarantine/batch={batch_id}")
        event_log.append(
            cleaning.weight_events(cleaning.filter_complete_events(batch_df)),
            batch_id,
            "seq",
        )

    return StreamJob(events, output_dir, process_batch, event_log.read)


def item_counters(events: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each item's funnel counts, total weight, conversion rate and last event time.

    Spark holds one small row of state per item, and pre-aggregates each batch before the shuffle.
    """
    counters = (
        events.where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            *funnel_counts("item_views", "item_cart_adds", "item_transactions"),
            F.sum(event_weight(default=0.0)).alias("total_weight"),
            F.max("timestamp_ms").alias("last_ms"),
        )
        .withColumn(
            "item_conversion_rate", rate_per_view("item_transactions", "item_views")
        )
        .withColumn("last_event", epoch_ms_to_timestamp(F.col("last_ms")))
        .drop("last_ms")
    )
    table = KeyedTable(
        events.sparkSession,
        f"{output_dir}/item_counters",
        counters.schema.toDDL(),
        ["item_id"],
    )
    return StreamJob(counters, output_dir, table.upsert, table.read, "update")
