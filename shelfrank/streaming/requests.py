"""Serve recommendations for a stream of requests."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core import files
from shelfrank.operators import serving
from shelfrank.sources.journal import TimePartitionedLog
from shelfrank.sources.schemas import RECOMMEND_REQUESTS
from shelfrank.sources.tables import empty_table, read_optional, stage_table
from shelfrank.streaming.runner import StreamJob

_RESPONSES_SCHEMA = f"{serving.RESPONSES_SCHEMA}, store_version INT"


class Release(NamedTuple):
    """A published version of the recommendations, serving requests that match ``covers``.

    ``lists_of`` looks up the personalized lists for the users in a DataFrame without a full scan.
    """

    version: int
    covers: Column
    lists_of: Callable[[DataFrame], DataFrame]
    fallback_ids: Sequence[int]

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return responses for the valid requests covered by this release."""
        covered_df = requests.where(self.covers)
        responses = serving.recommend(
            covered_df, self.lists_of(covered_df), self.fallback_ids
        )
        return responses.withColumn("store_version", F.lit(self.version))


def recommendations(
    requests: DataFrame,
    get_active_releases: Callable[[DataFrame], Sequence[Release]],
    output_dir: str,
) -> StreamJob:
    """Serve each request exactly once, from the release that covers it.

    ``get_active_releases`` is called with the requests of every batch, so new releases are picked
    up without a restart. The releases it returns must not overlap. Requests not covered by any
    release are persisted to a pending table and retried in each subsequent batch.

    All requests are appended to a log, including rejected ones with their reason, and only those
    not already logged are served. Duplicates are therefore detected no matter how late they arrive.
    """
    spark = requests.sparkSession
    request_log = TimePartitionedLog(
        spark,
        f"{output_dir}/requests",
        f"{RECOMMEND_REQUESTS}, reject_reason STRING",
        keys=["request_id"],
        time_ms="unix_millis(requested_at)",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = (
            request_log.append(batch_df, batch_id)
            .where("reject_reason IS NULL")
            .drop("reject_reason")
        )
        pending_df = new_df.union(
            read_optional(spark, f"{output_dir}/waiting/{batch_id}", RECOMMEND_REQUESTS)
        )
        releases = get_active_releases(pending_df)
        response_dfs = (release.answer(pending_df) for release in releases)
        responses = reduce(
            DataFrame.unionByName, response_dfs, empty_table(spark, _RESPONSES_SCHEMA)
        )
        stage_table(responses, f"{output_dir}/responses/batch={batch_id}")

        is_covered = reduce(
            operator.or_, (release.covers for release in releases), F.lit(False)
        )
        uncovered_df = pending_df.where(~is_covered)
        retry_path = f"{output_dir}/waiting/{batch_id + 1}"
        if files.exists(spark, retry_path) or not uncovered_df.isEmpty():
            stage_table(uncovered_df, retry_path)

    def read_responses() -> DataFrame:
        return read_optional(spark, f"{output_dir}/responses", _RESPONSES_SCHEMA).drop(
            "batch"
        )

    return StreamJob(
        serving.validate_requests(requests), output_dir, process_batch, read_responses
    )
