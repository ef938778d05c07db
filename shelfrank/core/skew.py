"""Utilities for handling data skew caused by hot keys, such as a crawler or a bestseller."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.session import shuffle_partitions

MIN_HOT_ROWS = 5_000
SKEW_SAMPLE_FRACTION = 0.02
SALT_BUCKETS_PER_SHARE = 16
MAX_PARTITION_ROWS = 500_000
_UNLIMITED_PARTITIONS = 2**31 - 1


def hot_keys(df: DataFrame, key: str, parts: int | None = None) -> list:
    """Return the values of ``key`` that account for more than ``1 / parts`` of the rows.

    Fewer than ``parts`` values are returned; ``parts`` defaults to the shuffle partition count.
    Frequencies are estimated from a random sample of the key column. An estimate is sufficient
    because it only affects how a key's rows are processed, never which rows are processed.
    """
    return sorted(
        _estimate_hot_key_shares(df, key, parts or shuffle_partitions(df.sparkSession))
    )


def repartition_by_size(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition up to ``size`` rows by non-skewed ``keys`` ahead of an aggregation or window.

    The session's shuffle partition count is fixed, so partition size would grow with the table. If
    the table is too large for that count, it gets a partition count proportional to its size.
    """
    num_partitions = math.ceil(size / MAX_PARTITION_ROWS)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > shuffle_partitions(df.sparkSession)
        else df
    )


def count_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their ``count``, keeping the data per task bounded.

    For large inputs, only heavily duplicated rows are pre-aggregated before the shuffle. Map-side
    aggregation of mostly distinct rows saves nothing and needs a hash table as large as the task's
    input.
    """
    row_count = df.count()
    row_hash = F.xxhash64(*df.columns)
    if row_count <= MAX_PARTITION_ROWS * shuffle_partitions(df.sparkSession):
        return df.groupBy(df.columns).count()
    hot_hashes = hot_keys(
        df.select(row_hash.alias("hash")), "hash", row_count // MAX_PARTITION_ROWS
    )
    non_skewed_df = repartition_by_size(
        df.where(~row_hash.isin(hot_hashes)), row_count, *df.columns
    )
    skewed_df = df.where(row_hash.isin(hot_hashes))
    return (
        non_skewed_df.groupBy(df.columns)
        .count()
        .union(skewed_df.groupBy(df.columns).count())
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits the skewed partitions of ``df``, unless the join shares its partitioning with an
    aggregation directly before or after it, as is typical for a feature table. A no-op coalesce
    hides that partitioning from the planner so that the skew join optimization still applies.
    """
    joined_df = df.join(lookup_df.coalesce(_UNLIMITED_PARTITIONS), on, how)
    return joined_df.coalesce(_UNLIMITED_PARTITIONS)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    salt: Column | str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` that salts hot keys instead of relying on AQE skew handling.

    Rows of a hot key are hashed by ``salt`` into a number of buckets that scales with the key's
    frequency, and only that key's lookup rows are replicated to each bucket. Hot key detection
    scans ``df``, or a cheaper ``probe`` DataFrame with the same keys, and is skipped when the
    lookup table is small enough to broadcast.
    """
    if _fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, key, how)
    num_partitions = shuffle_partitions(df.sparkSession)
    hot_key_shares = _estimate_hot_key_shares(
        df if probe is None else probe, key, num_partitions
    )
    if not hot_key_shares:
        return lookup_join(df, lookup_df, key, how)
    num_buckets = _salt_bucket_count(key, hot_key_shares)
    salted_df = df.withColumn("_lane", F.pmod(F.hash(salt), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, "_lane"], how).drop("_lane")


def _estimate_hot_key_shares(df: DataFrame, key: str, parts: int) -> dict:
    """Estimate each hot key's row count as a multiple of the average size of ``parts`` partitions.

    The null key in the rollup holds the grand total.
    """
    sample_df = df.select(key).dropna().sample(SKEW_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample_df.rollup(key)
        .count()
        .orderBy(F.desc("count"))
        .limit(parts + 1)
        .collect()
    )
    avg_partition_rows = counts.pop(None, 0) / parts
    threshold = max(avg_partition_rows, MIN_HOT_ROWS * SKEW_SAMPLE_FRACTION)
    return {
        value: count / avg_partition_rows
        for value, count in counts.items()
        if count > threshold
    }


def _salt_bucket_count(key: str, hot_key_shares: dict) -> Column:
    """Return the number of salt buckets for each row's key.

    Counts are rounded up to powers of two, so each row needs only a few set lookups.
    """
    keys_by_bucket_count = defaultdict(list)
    for value, share in hot_key_shares.items():
        keys_by_bucket_count[
            2 ** math.ceil(math.log2(share * SALT_BUCKETS_PER_SHARE))
        ].append(value)
    cases = (
        F.when(F.col(key).isin(values), count)
        for count, values in keys_by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the plan's leaf nodes is within the broadcast threshold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return total_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
