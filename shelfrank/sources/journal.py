"""An append-only Parquet table that deduplicates by key, however late the duplicates arrive."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core import files
from shelfrank.core.ordering import first_per_key
from shelfrank.core.skew import MAX_PARTITION_ROWS, hot_keys
from shelfrank.functions.times import DAY_MS
from shelfrank.session import task_count
from shelfrank.sources.tables import empty_table

# Maps each period to the inclusive (start, end) range to read, in milliseconds.
TimeRanges = dict[int, tuple[int, int]]

# Out-of-range timestamps are clamped to the first or last period to bound the partition count.
_MAX_TIMESTAMP_MS = 100 * 365 * DAY_MS
_MAX_PUSHDOWN_RANGES = 32
_MIN_TASK_ROWS = 50_000
# The Parquet v2 writer uses delta encoding, which stores sorted timestamps compactly.
_COMPRESSION_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}


class _BatchPartition(NamedTuple):
    """A partition directory holding one period's rows from batches ``first`` through ``last``."""

    period: int
    first: int
    last: int
    path: str


@dataclass(frozen=True)
class TimePartitionedLog:
    """A log partitioned as ``period=P/batch=N`` and sorted by the SQL expression ``time_ms``.

    All rows with the same key must have the same timestamp. Deduplication then only has to read the
    keys in a batch's time ranges, which avoids an unbounded state store. Appends are idempotent: a
    batch is compared only with earlier batches and overwrites its own partitions, so replaying it
    after a failure at any point neither loses nor duplicates rows.

    Compaction is tiered. Every ``merge_every`` batches are compacted into one ``batch=FIRST-LAST``
    partition per period, as are every ``merge_every`` of those, and so on. Both the partitions per
    period and the write amplification grow logarithmically with the number of batches. Superseded
    partitions written by this run are deleted at the next compaction; the few left by earlier runs
    are ignored and can safely be expired.

    Set ``starts_large`` if batch 0 is a large, materialized table, to load it in a single shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    time_ms: str
    period_days: int = 7
    merge_every: int = 8
    starts_large: bool = False
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def append(
        self, df: DataFrame, batch_id: int, first_by: str | None = None
    ) -> DataFrame:
        """Append and return the rows with new keys.

        If rows share a key but differ otherwise, the first in ``first_by`` order is kept.
        """
        if self.starts_large and batch_id == 0 and first_by:
            return self._scan(self._start(df, first_by))
        keys = list(self.keys)
        new_rows = first_per_key(df, keys, [first_by]) if first_by else df.distinct()
        if batch_id > 0:
            self._compact(batch_id)
            # Semi-join against the batch's keys first to avoid shuffling the existing rows.
            existing = self.read(self.spans_of(df), before=batch_id)
            duplicates = existing.join(df.select(keys).distinct(), keys, "left_semi")
            new_rows = new_rows.join(duplicates, keys, "left_anti")
        with_batch_id = new_rows.withColumn(
            "journal_batch", F.lit(batch_id).cast("long")
        )
        return self._scan(self._write(with_batch_id, str(batch_id)))

    def _start(self, df: DataFrame, first_by: str) -> list[str]:
        """Bulk-load a large, materialized table as batch 0 for :meth:`append`.

        A single range repartition by time both co-locates duplicates and clusters rows by period.
        """
        keys = [F.expr(self.time_ms), *self.keys]
        key_hash = F.xxhash64(*self.keys)
        num_tasks = task_count(
            self.spark, df.count(), _MIN_TASK_ROWS, MAX_PARTITION_ROWS
        )
        if hot_hashes := hot_keys(df.select(key_hash.alias("hash")), "hash", num_tasks):
            deduped_hot_rows = first_per_key(
                df.where(key_hash.isin(hot_hashes)), keys, [first_by]
            )
            df = df.where(~key_hash.isin(hot_hashes)).union(deduped_hot_rows)
        new_rows = first_per_key(
            df.repartitionByRange(num_tasks, *keys), keys, [first_by]
        )
        with_batch_id = new_rows.withColumn("journal_batch", F.lit(0).cast("long"))
        return self._write(with_batch_id, "0", in_ranges=True)

    def read(
        self,
        time_ranges: TimeRanges | None = None,
        before: float = math.inf,
        since: int = 0,
    ) -> DataFrame:
        """Read the batches from ``since`` (inclusive) to ``before`` (exclusive).

        ``time_ranges`` prunes the scan, but rows outside those ranges may still be returned.
        """
        period_glob = (
            "*" if time_ranges is None else "{" + ",".join(map(str, time_ranges)) + "}"
        )
        paths = [
            p.path for p in self._live_folders(period_glob) if since <= p.last < before
        ]
        condition = f"journal_batch >= {since}" if since else "true"
        if not time_ranges or len(time_ranges) > _MAX_PUSHDOWN_RANGES:
            return self._scan(paths, condition)
        predicates = (
            f"journal_ms BETWEEN {start} AND {end}"
            for start, end in time_ranges.values()
        )
        return self._scan(paths, f"{condition} AND ({' OR '.join(predicates)})")

    def spans_of(
        self, df: DataFrame, earlier_ms: int = 0, later_ms: int = 0
    ) -> TimeRanges:
        """Return the time range that ``df`` covers in each period.

        Timestamps are padded by ``earlier_ms`` and ``later_ms``, which must total under one period.
        """
        bounds = (
            df.selectExpr(
                f"{self.time_ms} - {earlier_ms} AS first",
                f"{self.time_ms} + {later_ms} AS last",
            )
            .selectExpr("*", "explode(array(first, last)) AS journal_ms")
            .groupBy(self._period())
            .agg(F.min("first"), F.max("last"))
        )
        return {period: (start, end) for period, start, end in bounds.collect()}

    def next_batch_id(self) -> int:
        """Return an ID greater than that of any stored batch, for writers without a checkpoint."""
        return (
            max((partition.last for partition in self._live_folders("*")), default=0)
            + 1
        )

    def _period(self) -> Column:
        return F.expr(
            f"least(greatest(journal_ms, 0), {_MAX_TIMESTAMP_MS}) div {self.period_days * DAY_MS}"
        )

    def _write(
        self, df: DataFrame, batch_range: str, in_ranges: bool = False
    ) -> list[str]:
        timestamped = df.withColumn("journal_ms", F.expr(self.time_ms))
        output_df = timestamped.withColumns(
            {"period": self._period(), "batch": F.lit(batch_range)}
        )
        (
            (output_df if in_ranges else output_df.hint("rebalance", "period"))
            .sortWithinPartitions("period", "batch", "journal_ms")
            .write.options(
                partitionOverwriteMode="dynamic",
                **(_COMPRESSION_OPTIONS if in_ranges else {}),
            )
            .parquet(self.path, mode="overwrite", partitionBy=["period", "batch"])
        )
        paths = files.glob_paths(
            self.spark, f"{self.path}/period=*/batch={batch_range}"
        )
        self._written.update(paths)
        return paths

    def _compact(self, batch_id: int) -> None:
        """Compact the batches just before ``batch_id``, which can no longer be replayed."""
        if batch_id % self.merge_every:
            return
        num_batches = self.merge_every
        while batch_id % (num_batches * self.merge_every) == 0:
            num_batches *= self.merge_every
        active = self._live_folders("*")
        for stale_path in self._written - {p.path for p in active}:
            files.remove_own_folder(self.spark, stale_path)
            self._written.remove(stale_path)
        eligible = [p for p in active if batch_id - num_batches <= p.first < batch_id]
        count_by_period = Counter(p.period for p in eligible)
        if sources := [p.path for p in eligible if count_by_period[p.period] > 1]:
            for path in self._write(
                self._stored(sources), f"{batch_id - num_batches}-{batch_id - 1}"
            ):
                files.write_text(self.spark, f"{path}/_SUCCESS", "")

    def _live_folders(self, period_glob: str) -> list[_BatchPartition]:
        """List the partitions that have not been superseded by a completed compaction."""
        partitions, active = [], []
        for path in files.glob_paths(
            self.spark, f"{self.path}/period={period_glob}/batch=*"
        ):
            period, first, last = re.search(
                r"=(\d+)/batch=(\d+)-?(\d*)$", path
            ).groups()
            if not last or files.exists(self.spark, f"{path}/_SUCCESS"):
                partitions.append(
                    _BatchPartition(int(period), int(first), int(last or first), path)
                )
        for partition in sorted(partitions, key=lambda p: (p.period, p.first, -p.last)):
            if not active or (partition.period, partition.first) > (
                active[-1].period,
                active[-1].last,
            ):
                active.append(partition)
        return active

    def _scan(self, paths: list[str], condition: str = "true") -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        return self._stored(paths).where(condition).drop("journal_ms", "journal_batch")

    def _stored(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, journal_ms BIGINT, journal_batch BIGINT"
        return self.spark.read.schema(schema).parquet(*paths)
