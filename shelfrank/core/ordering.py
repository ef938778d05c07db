"""Top-k and ranking utilities that avoid sorting a whole table or skewed group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.core.skew import hot_keys
from shelfrank.functions.numeric import nested_literal
from shelfrank.session import shuffle_partitions

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in the low 33 bits and the partition id above.
_ROW_BITS = 33


def score_desc_order(score_col: str, tiebreak_col: str = "item_id") -> SortOrder:
    """Return the standard ranking order: score descending with nulls last, then id ascending."""
    return [F.desc(score_col), tiebreak_col]


def top_k(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark limits each group to ``k`` rows on the map side, before the shuffle. That optimization
    only applies to small ``k``, so for larger values the limit is first applied to salted subgroups.
    """
    spark = df.sparkSession
    in_top_k = F.col(rank_col) <= k
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(spark)))
        df = (
            _with_row_number(df, [*keys, salt], order, rank_col)
            .where(in_top_k)
            .drop(rank_col)
        )
    return _with_row_number(df, keys, order, rank_col).where(in_top_k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order, 1, "_first").drop("_first")


def top_n(df: DataFrame, order: SortOrder, n: int, rank_col: str = "rank") -> DataFrame:
    """Return the first ``n`` rows overall, with a 1-based ``rank_col`` as the first column."""
    # orderBy + limit yields a single sorted partition, so its row ids are consecutive from 0.
    row_number = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_col), "*")


def with_global_index(
    df: DataFrame, order: SortOrder, index_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based index following a total ``order``, and return the result and its row count.

    Rows are range-partitioned, sorted and numbered within each partition. Materializing them fixes
    that numbering, so the partition offsets can then be derived from per-partition counts.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    global_index = nested_literal(offsets, "ARRAY<BIGINT>")[partition_id] + F.col(
        index_col
    ) % (1 << _ROW_BITS)
    return sorted_df.withColumn(index_col, global_index), offsets[-1]


def rank_within_groups(
    df: DataFrame,
    key: str,
    order: SortOrder,
    rank_col: str = "rank",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, of any size. ``key`` must be non-null.

    Non-skewed groups use a window, while hot keys are range-partitioned across tasks. Hot keys are
    detected by scanning ``df``, or a cheaper ``probe`` DataFrame with the same keys.
    """
    hot_values = hot_keys(df if probe is None else probe, key)
    if not hot_values:
        return _with_row_number(df, [key], order, rank_col).withColumn(
            rank_col, F.col(rank_col).cast("long")
        )
    is_hot = F.col(key).isin(hot_values)
    indexed_df, _ = with_global_index(df.where(is_hot), [key, *order], "_position")
    offsets_df = indexed_df.groupBy(key).agg(F.min("_position").alias("_start"))
    hot_ranked_df = indexed_df.join(F.broadcast(offsets_df), key).select(
        *df.columns, F.expr("_position - _start + 1").alias(rank_col)
    )
    return _with_row_number(df.where(~is_hot), [key], order, rank_col).unionByName(
        hot_ranked_df
    )


def _with_row_number(
    df: DataFrame, keys: SortOrder, order: SortOrder, rank_col: str
) -> DataFrame:
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
