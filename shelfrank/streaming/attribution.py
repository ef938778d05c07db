"""Streaming attribution of user actions to recommendation impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import MINUTE_MS
from shelfrank.operators.experiments import ATTRIBUTION_MINUTES, attribute_actions
from shelfrank.session import run_concurrently
from shelfrank.sources.journal import TimePartitionedLog, TimeRanges
from shelfrank.sources.schemas import IMPRESSION_ACTIONS
from shelfrank.sources.tables import read_optional, stage_table
from shelfrank.streaming.runner import StreamJob

_IMPRESSIONS_SCHEMA = "impression_id BIGINT, shown_at TIMESTAMP, user_id BIGINT, arm STRING, items ARRAY<BIGINT>"
_MATCHES_SCHEMA = (
    "action_id BIGINT, impression_id BIGINT, user_id BIGINT, arm STRING, item_id BIGINT, "
    "action_type STRING, list_position INT"
)


def attributed_actions(
    impressions: DataFrame,
    actions: DataFrame,
    output_dir: str,
    window_minutes: int = ATTRIBUTION_MINUTES,
) -> StreamJob:
    """Append each impression-action match once, in the first batch where both rows are available.

    Rows can be arbitrarily late, so a stream-stream join could never evict its state. Instead, both
    streams are persisted to time-partitioned logs, and each batch reads only the time ranges within
    the attribution window of its rows.
    """
    spark = impressions.sparkSession
    window_ms = window_minutes * MINUTE_MS
    impression_log = TimePartitionedLog(
        spark,
        f"{output_dir}/lists",
        _IMPRESSIONS_SCHEMA,
        ["impression_id"],
        "unix_millis(shown_at)",
    )
    action_log = TimePartitionedLog(
        spark,
        f"{output_dir}/actions",
        IMPRESSION_ACTIONS,
        ["action_id"],
        "unix_millis(acted_at)",
    )
    valid_impressions = impressions.where("size(recommendations) > 0").selectExpr(
        "struct(impression_id, shown_at, user_id, arm, recommendations.item_id AS items) AS shown"
    )
    valid_actions = actions.dropna(subset=["acted_at", "impression_id", "item_id"])
    combined_df = valid_impressions.unionByName(
        valid_actions.select(F.struct("*").alias("acted")), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_log(
            log: TimePartitionedLog, struct_col: str, **padding: int
        ) -> tuple[DataFrame, TimeRanges]:
            new_df = log.append(
                batch_df.where(f"{struct_col} IS NOT NULL").select(f"{struct_col}.*"),
                batch_id,
            )
            return new_df, log.spans_of(new_df, **padding)

        (new_impressions, action_ranges), (new_actions, impression_ranges) = (
            run_concurrently(
                spark,
                lambda: append_to_log(impression_log, "shown", later_ms=window_ms),
                lambda: append_to_log(action_log, "acted", earlier_ms=window_ms),
            )
        )
        matches = attribute_actions(
            impression_log.read(impression_ranges), new_actions, window_minutes
        ).union(
            attribute_actions(
                new_impressions,
                action_log.read(action_ranges, before=batch_id),
                window_minutes,
            )
        )
        stage_table(matches, f"{output_dir}/matches/batch={batch_id}")

    def read_matches() -> DataFrame:
        return read_optional(spark, f"{output_dir}/matches", _MATCHES_SCHEMA).drop(
            "batch"
        )

    return StreamJob(combined_df, output_dir, process_batch, read_matches)
