"""A hash-sharded Parquet table that supports key lookups without a full scan.

Rows are sorted by key hash and range-partitioned on it into shards, one directory per shard. A
lookup reads only the shards that may contain its keys. It also pushes the hashes down to the
Parquet reader, which skips row groups using their statistics and bloom filters.

Shards are numbered as nodes of a tree: the root, 1, covers the full hash range, and shard ``s`` has
eight children starting at ``8 * s``. A key's hash is its shard ID at the leaf level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.sources.tables import empty_table

MAX_PUSHED_KEYS = 2_000
ROW_GROUP_BYTES = 2 << 20
LEVELS = 20
_LEVEL_BITS = 3


class ShardPart(NamedTuple):
    """Metadata for one write to one shard: its row count (``rows``) and max time (``latest``)."""

    folder: str
    shard: int
    rows: int
    latest: int | None

    @property
    def level(self) -> int:
        """The depth of the shard in the tree, where the root is level 0."""
        return self.shard.bit_length() // _LEVEL_BITS

    @property
    def path(self) -> str:
        """The path of this part, relative to the table directory."""
        return f"{self.folder}/shard={self.shard}"


@dataclass(frozen=True)
class ShardedTable:
    """An immutable table snapshot, made up of immutable ``parts`` stored under ``path``."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    parts: Sequence[ShardPart] = ()

    def appended(
        self,
        df: DataFrame,
        subdir: str,
        level: Column | int,
        time_expr: str | None = None,
        in_ranges: bool = False,
    ) -> ShardedTable:
        """Write ``df`` to a new subdirectory, sharded at ``level``, and return the new snapshot.

        Each part records the maximum of the SQL expression ``time_expr``. Set ``in_ranges`` to skip
        the shuffle when ``df`` is already partitioned by :func:`hash_range`.
        """
        parquet_options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.bloom.filter.enabled#key_hash": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.enable.dictionary#key_hash": False,
        }
        shift_bits = (LEVELS - F.lit(level)) * _LEVEL_BITS
        shard = F.call_function("shiftright", self._key_hash(), shift_bits).alias(
            "shard"
        )
        sharded_df = df.select(
            *self._fields.names, self._key_hash().alias("key_hash"), shard
        )
        partitioned_df = (
            sharded_df if in_ranges else sharded_df.hint("rebalance", "shard")
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "key_hash")
        sorted_df.write.options(**parquet_options).partitionBy("shard").parquet(
            f"{self.path}/{subdir}"
        )

        written_df = self.spark.read.schema(sharded_df.schema).parquet(
            f"{self.path}/{subdir}"
        )
        stats_df = written_df.groupBy("shard").agg(
            F.count("*"), F.expr(f"max(bigint({time_expr or 'NULL'}))")
        )
        return replace(
            self,
            parts=(
                *self.parts,
                *(ShardPart(subdir, *row) for row in stats_df.collect()),
            ),
        )

    def scan(self, among: DataFrame | None = None) -> DataFrame:
        """Read all rows or, if ``among`` is given, a superset of the rows matching its keys."""
        parts, predicate = self.parts, "true"
        if among is not None and parts:
            parts, predicate = self._narrowed(
                among.select(self._key_hash().alias("key_hash"))
            )
        if not parts:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, key_hash BIGINT")
        df = reader.parquet(*(f"{self.path}/{part.path}" for part in parts))
        return df.where(predicate).drop("key_hash")

    def _narrowed(self, hashes_df: DataFrame) -> tuple[list[ShardPart], str]:
        """Return the parts that may contain the given hashes, and a predicate to push down.

        Above ``MAX_PUSHED_KEYS`` hashes, the predicate is ``true`` and only shard IDs are collected,
        at a level bounded by the number of parts.
        """
        shards = [
            key_hash for (key_hash,) in hashes_df.distinct().take(MAX_PUSHED_KEYS + 1)
        ]
        level, predicate = LEVELS, f"key_hash IN ({', '.join(map(str, shards))})"
        if len(shards) > MAX_PUSHED_KEYS:
            level, predicate = required_shard_levels(len(self.parts), 1) + 1, "true"
            shards_df = hashes_df.select(
                F.shiftright("key_hash", (LEVELS - level) * _LEVEL_BITS)
            )
            shards = [shard for (shard,) in shards_df.distinct().collect()]
        candidate_shards = {
            _ancestor_shard(shard, up) for shard in shards for up in range(level + 1)
        }
        parts = [
            p
            for p in self.parts
            if _ancestor_shard(p.shard, p.level - level) in candidate_shards
        ]
        return parts, predicate

    @property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _key_hash(self) -> Column:
        key_cols = (F.col(key).cast(self._fields[key].dataType) for key in self.keys)
        hash_bits = LEVELS * _LEVEL_BITS
        return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - hash_bits) + (
            1 << hash_bits
        )


def hash_range(keys: Sequence[str], num_ranges: int) -> Column:
    """Bucket the hash of ``keys`` into ``num_ranges`` equal ranges, each overlapping few shards."""
    return F.shiftright(
        F.shiftrightunsigned(F.xxhash64(*keys), 32) * num_ranges, 32
    ).cast("int")


def required_shard_levels(num_rows: int, max_shard_rows: int) -> int:
    """Return the number of eight-way splits needed for at most ``max_shard_rows`` rows per shard."""
    num_shards = -(-num_rows // max_shard_rows)
    return -(-max(num_shards - 1, 0).bit_length() // _LEVEL_BITS)


def _ancestor_shard(shard: int, levels_up: int) -> int:
    return shard >> _LEVEL_BITS * max(levels_up, 0)
