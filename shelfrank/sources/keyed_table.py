"""A Parquet table of the latest row per key, maintained by micro-batch upserts."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core import files
from shelfrank.core.ordering import first_per_key
from shelfrank.core.scratch import materialize
from shelfrank.sources.sharded_table import (
    LEVELS,
    ShardPart,
    ShardedTable,
    required_shard_levels,
)

SHARD_ROWS = 250_000
PARTS_BEFORE_MERGE = 6
# Compaction budget: existing rows a batch may rewrite per incoming row. Enough to avoid a backlog.
MERGE_ALLOWANCE = 16
# Snapshot retention, in batches.
KEPT_BATCHES = 8


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: batches write only changed rows, and readers take the latest per key.

    Rows are sharded by the ``located_by`` columns (``keys`` by default), so a batch reads only the
    shards for its own keys. A shard that accumulates several parts is compacted, and split if it
    has grown large. Compaction work is proportional to the batch size, so a batch never rewrites an
    entire large table.

    A batch commits by writing a manifest of the table's parts, and a replayed batch restarts from
    the previous manifest. Files that no recent manifest references are deleted if this run wrote
    them; the few left by earlier runs are ignored.

    ``expires_by`` is a SQL time expression that must never decrease for a key. Rows expire when it
    is before the expiry cutoff (``horizon``). They are hidden from reads, and physically removed
    when their files are compacted or contain only expired rows.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    located_by: Sequence[str] | None = None
    expires_by: str | None = None
    _last_use: dict[str, int] = field(default_factory=dict, init=False, compare=False)

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int,
        size: int | None = None,
        horizon: int | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Insert or update the rows in ``changes``, which must be unique by key.

        Pass an upper bound on the row count as ``size`` to avoid materializing and counting them.
        The expiry cutoff advances to ``horizon`` if that is later. For ``in_ranges``, see
        :meth:`~shelfrank.sources.sharded_table.ShardedTable.appended`.
        """
        if size is None:
            changes = materialize(changes)
            size = changes.count()
        table, previous_horizon = self._state(batch_id)
        horizon = max({horizon, previous_horizon} - {None}, default=None)
        if horizon is not None:
            unexpired = [
                p for p in table.parts if p.latest is None or p.latest >= horizon
            ]
            table = replace(table, parts=unexpired)

        existing_parts = set(table.parts)
        attempt_id = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        table = self._merged(
            table, f"merged-{attempt_id}", MERGE_ALLOWANCE * size, horizon
        )
        if size:
            versioned = changes.withColumn("version", F.lit(batch_id).cast("long"))
            folder = f"changes-{attempt_id}"
            level = required_shard_levels(size, SHARD_ROWS)
            table = table.appended(versioned, folder, level, self.expires_by, in_ranges)
        manifest_name = f"parts-{batch_id}.json"
        manifest = {"parts": table.parts, "horizon": horizon}
        new_paths = _paths(set(table.parts) - existing_parts)
        if not files.exists(self.spark, f"{self.path}/{manifest_name}"):
            new_paths.add(manifest_name)
        files.write_json(self.spark, f"{self.path}/{manifest_name}", manifest)
        self._tidy(new_paths | (_paths(table.parts) & self._last_use.keys()), batch_id)

    def read(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one committed before batch ``before``.

        If ``among`` is given, return only the rows matching its keys.
        """
        table, horizon = self._state(before)
        versions = table.scan(among)
        if among is not None:
            versions = versions.join(among, list(table.keys), "left_semi")
        if len({part.folder for part in table.parts}) > 1:
            versions = self._latest(versions)
        return self._unexpired(versions, horizon).drop("version")

    def horizon(self, before: float = math.inf) -> int | None:
        """Return the expiry cutoff time, or ``None`` if it has not been set."""
        return self._state(before)[1]

    def next_batch_id(self) -> int:
        """Return the ID following that of the last committed batch."""
        return self._listing(math.inf)[0] + 1

    def _merged(
        self, table: ShardedTable, folder: str, row_budget: int, horizon: int | None
    ) -> ShardedTable:
        """Compact shards, starting with those with the most parts, until over ``row_budget``."""
        by_shard = defaultdict(list)
        by_new_level = defaultdict(list)
        for part in table.parts:
            by_shard[part.shard].append(part)
        for parts in sorted(by_shard.values(), key=len, reverse=True):
            if len(parts) < PARTS_BEFORE_MERGE or row_budget < 0:
                break
            num_rows = sum(part.rows for part in parts)
            by_new_level[
                min(
                    parts[0].level + required_shard_levels(num_rows, SHARD_ROWS), LEVELS
                )
            ] += parts
            row_budget -= num_rows
        if not by_new_level:
            return table
        sources = (
            replace(table, parts=parts).scan().withColumn("_level", F.lit(level))
            for level, parts in by_new_level.items()
        )
        compacted = self._unexpired(
            self._latest(reduce(DataFrame.union, sources)), horizon
        )
        unchanged = replace(
            table, parts=sorted(set(table.parts).difference(*by_new_level.values()))
        )
        return unchanged.appended(compacted, folder, F.col("_level"), self.expires_by)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, [F.desc("version")])

    def _unexpired(self, df: DataFrame, horizon: int | None) -> DataFrame:
        has_expiry = self.expires_by is not None and horizon is not None
        return df.where(F.expr(self.expires_by) >= horizon) if has_expiry else df

    def _state(self, before: float) -> tuple[ShardedTable, int | None]:
        _, manifest = self._listing(before)
        schema = f"{self.schema}, version BIGINT"
        shard_keys = self.located_by or self.keys
        parts = [ShardPart(*part) for part in manifest["parts"]]
        return (
            ShardedTable(self.spark, self.path, schema, shard_keys, parts),
            manifest["horizon"],
        )

    def _listing(self, before: float) -> tuple[int, dict]:
        manifests = files.iter_numbered_json(
            self.spark, f"{self.path}/parts-*.json", before
        )
        return next(manifests, (-1, {"parts": [], "horizon": None}))

    def _tidy(self, active_owned_paths: set[str], batch_id: int) -> None:
        self._last_use.update(dict.fromkeys(active_owned_paths, batch_id))
        for path, last_used_batch in list(self._last_use.items()):
            if last_used_batch <= batch_id - KEPT_BATCHES:
                files.remove_own_folder(self.spark, f"{self.path}/{path}")
                del self._last_use[path]


def _paths(parts: Sequence[ShardPart] | set[ShardPart]) -> set[str]:
    return {path for part in parts for path in (part.folder, part.path)}
