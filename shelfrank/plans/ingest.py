"""Jobs that ingest raw CSV data into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core import files
from shelfrank.core.scratch import materialize
from shelfrank.plans.shop import ShopTables, resolve_outputs
from shelfrank.settings import Outputs
from shelfrank.sources.event_csv import FIELDS, KEY_FIELDS, parse_event_lines
from shelfrank.sources.journal import TimePartitionedLog
from shelfrank.sources.property_csv import read_item_properties
from shelfrank.sources.tables import stage_table

_MERGED_LOG_SCHEMA = (
    "visitorid BIGINT, itemid BIGINT, timestamp_ms BIGINT, event STRING, transactionid BIGINT, "
    "origin STRING, source_id BIGINT"
)


def ingest_event_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw event lines into a typed table, and quarantine invalid lines with a reason."""
    lines = ShopTables(spark, data_dir).table("event_lines")
    accepted, quarantined = store_event_lines(lines, resolve_outputs(spark, output_dir))
    rejected = quarantined.select("line_id", "status")
    return accepted.selectExpr("line_id", "'ok' AS status", *FIELDS).unionByName(
        rejected, True
    )


def merge_event_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming lines into the stored event log, deduplicating on the event key.

    The first run bootstraps the log from ``shop_events``. Each run appends only events with a new
    key, so the merge is idempotent and safe to rerun after an interruption.
    """
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    event_log = open_event_log(shop, out)
    merge_lines(event_log, shop.table("event_lines"), out)
    return event_log.read()


def open_event_log(shop: ShopTables, out: Outputs) -> TimePartitionedLog:
    """Open the deduplicated output event log, bootstrapping from ``shop_events`` on first use."""
    path = f"{out.tables}/event_log"
    event_log = TimePartitionedLog(
        shop.spark,
        path,
        _MERGED_LOG_SCHEMA,
        KEY_FIELDS,
        "timestamp_ms",
        starts_large=True,
    )
    marker_path = f"{event_log.path}/_STARTED"
    if not files.exists(shop.spark, marker_path):
        valid_events = shop.table("shop_events").dropna(subset=KEY_FIELDS)
        initial_events = valid_events.selectExpr(
            *FIELDS, "'log' AS origin", "seq AS source_id"
        )
        event_log.append(initial_events, batch_id=0, first_by="source_id")
        files.write_text(shop.spark, marker_path, "")
    return event_log


def merge_lines(event_log: TimePartitionedLog, lines: DataFrame, out: Outputs) -> None:
    """Append incoming events that are not yet in the log, and quarantine invalid lines."""
    accepted, _ = store_event_lines(lines, out)
    incoming_events = accepted.selectExpr(
        *FIELDS, "'delivery' AS origin", "line_id AS source_id"
    )
    event_log.append(incoming_events, event_log.next_batch_id(), first_by="source_id")


def store_event_lines(lines: DataFrame, out: Outputs) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once, and overwrite the tables of accepted events and quarantined lines."""
    parsed = materialize(parse_event_lines(lines))
    accepted = parsed.where("status = 'ok'").select("line_id", *FIELDS)
    rejected = parsed.where("status != 'ok'").select(
        "line_id", "file_name", "raw_line", "status"
    )
    return (
        stage_table(accepted, f"{out.tables}/delivered_events"),
        stage_table(rejected, f"{out.tables}/quarantined_lines"),
    )


def store_item_properties(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load item property CSV files losslessly into a typed table."""
    output_path = f"{resolve_outputs(spark, output_dir).tables}/item_properties"
    return stage_table(read_item_properties(spark, csv_path), output_path)
