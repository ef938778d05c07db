"""Exact order statistics using iterative histogram refinement.

Spark's exact ``percentile`` collects every distinct value of a group in one task. Here, each pass
counts values in a bounded number of ordered buckets, and the next pass refines only the buckets
that contain a target position. Only counts are shuffled, and a bucket is sorted once it is known to
be small. The input is scanned two or three times, so materialize expensive plans first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.core.skew import lookup_join

NUM_BUCKETS = 4096
MAX_SORT_ROWS = 200_000
# For jobs that use a single-pass approximate sketch: rank error is at most row count / accuracy.
SKETCH_ACCURACY = 10_000

_MIN_SCALE = 1e-9
_BUCKET_AGGREGATES = ("count(*) AS size", "min(value) AS low", "max(value) AS high")


def order_statistic(
    df: DataFrame,
    column: Column | str,
    position_fn: Callable[[int], int],
    sortable_rows: int = MAX_SORT_ROWS,
) -> int | None:
    """Return the value at 0-based sorted position ``position_fn(n)`` among ``n`` non-null integers.

    Returns ``None`` if the position is out of range.
    """
    values_df = df.select(column).toDF("value").dropna()
    bucket_expr = _log_scale_bucket(NUM_BUCKETS)
    position = None
    while True:
        histogram = (
            values_df.groupBy(bucket_expr)
            .agg(*map(F.expr, _BUCKET_AGGREGATES))
            .toArrow()
            .sort_by("low")
        )
        sizes = histogram["size"].to_numpy()
        if position is None:
            position = position_fn(int(sizes.sum()))
        if not 0 <= position < sizes.sum():
            return None
        bucket_index = sizes.cumsum().searchsorted(position, "right")
        position -= int(sizes[:bucket_index].sum())
        low = histogram["low"][bucket_index].as_py()
        high = histogram["high"][bucket_index].as_py()
        if low == high:
            return low
        values_df = values_df.where(f"value BETWEEN {low} AND {high}")
        if sizes[bucket_index] <= sortable_rows:
            return values_df.orderBy("value").offset(position).first().value
        bucket_expr = F.expr(f"value div {(high - low) // NUM_BUCKETS + 1}")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute quantiles of ``column`` per group, interpolated at 0-based position ``(n - 1) * p``.

    Returns the keys, which must be non-null, and a ``quantiles`` array in the order of
    ``probabilities``. Null values are ignored, and groups without values are omitted. Positions use
    integer arithmetic, so a quantile that falls on a row equals that row's value exactly.
    """
    fractions = [Fraction(p).limit_denominator(100_000) for p in probabilities]
    positions = [f"last * {p.numerator} div {p.denominator}" for p in fractions]
    target_condition = " OR ".join(
        f"before <= {pos} + 1 AND {pos} < before + size" for pos in positions
    )
    values_df = _with_coarse_bucket(df, keys, column)
    buckets_df = _refine_buckets(
        values_df, keys, target_condition, f"size > {sortable_rows}"
    )
    return (
        _split_buckets(buckets_df, values_df, keys, "value")
        .where(target_condition)
        .groupBy(*keys, "last")
        .agg(F.expr("collect_list(struct(before, low AS value)) AS found"))
        .select(*keys, _interpolate_quantiles(fractions).alias("quantiles"))
    )


def global_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return exact quantiles of a whole column, or ``None`` if it has no non-null values."""
    single_group_df = df.withColumn("is_filled", F.isnotnull(column))
    rows = exact_quantiles(
        single_group_df, ["is_filled"], column, probabilities
    ).collect()
    return rows[0].quantiles if rows else None


def compute_split_points(
    df: DataFrame, keys: Sequence[str], column: str, num_bins: int
) -> DataFrame:
    """Compute each group's ascending upper bounds, ``points``, for up to ``num_bins`` bins.

    The bins hold roughly equal numbers of rows. Most columns need a single pass and, unlike with a
    sketch, the result does not depend on row order.
    """
    boundary_condition = f"before * {num_bins} div (last + 1) < (before + size) * {num_bins} div (last + 1)"
    values_df = _with_coarse_bucket(df, keys, column)
    buckets_df = _refine_buckets(
        values_df, keys, boundary_condition, f"size * {num_bins} > last + 1"
    )
    return buckets_df.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(high)) AS points")
    )


def _log_scale_bucket(resolution: int) -> Column:
    """Return an ordered log-scale bucket id, which bounds the bucket count for any value range."""
    magnitude = f"ln(abs(double(value)) + {_MIN_SCALE}) - ln({_MIN_SCALE})"
    return F.expr(f"bigint(signum(value) * ceil(({magnitude}) * {resolution}))")


def _with_coarse_bucket(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    values_df = df.selectExpr(*keys, f"double({column}) AS value").dropna()
    return values_df.withColumn("coarse", _log_scale_bucket(128))


def _refine_buckets(
    values_df: DataFrame,
    keys: Sequence[str],
    target_condition: str,
    split_condition: str,
) -> DataFrame:
    """Refine the buckets matching ``target_condition`` and return them materialized.

    Buckets are split until none with multiple distinct values matches ``split_condition``. Both
    conditions are SQL predicates. A bucket holds ``size`` values from ``low`` to ``high``.
    ``before`` counts the preceding rows in its group, and ``last`` is the group's final position.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    buckets_df = materialize(
        values_df.groupBy(*keys, "coarse")
        .agg(*map(F.expr, _BUCKET_AGGREGATES))
        .selectExpr(
            "*",
            f"sum(size) OVER ({partition_clause} ORDER BY coarse) - size AS before",
            f"sum(size) OVER ({partition_clause}) - 1 AS last",
        )
        .where(target_condition)
    )
    while not buckets_df.where(f"low < high AND {split_condition}").isEmpty():
        sub_bucket_sql = f"floor((value - low) / (high - low) * {NUM_BUCKETS})"
        buckets_df = materialize(
            _split_buckets(buckets_df, values_df, keys, sub_bucket_sql).where(
                target_condition
            )
        )
    return buckets_df


def _split_buckets(
    buckets_df: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    sub_bucket_sql: str,
) -> DataFrame:
    """Split buckets with multiple distinct values by ``sub_bucket_sql``, recomputing ``before``."""
    parent_cols = [*keys, "coarse", "last", "before"]
    offset_sql = (
        f"sum(size) OVER (PARTITION BY {', '.join(parent_cols)} ORDER BY low) - size"
    )
    sub_buckets_df = (
        lookup_join(
            values_df, buckets_df.where("low < high"), [*keys, "coarse"], "inner"
        )
        .where("low <= value AND value <= high")
        .groupBy(*parent_cols, F.expr(f"{sub_bucket_sql} AS part"))
        .agg(*map(F.expr, _BUCKET_AGGREGATES))
        .selectExpr(
            *parent_cols[:-1], f"before + {offset_sql} AS before", "size", "low", "high"
        )
    )
    return buckets_df.where("low = high").unionByName(sub_buckets_df)


def _interpolate_quantiles(probabilities: Sequence[Fraction]) -> Column:
    """Linearly interpolate quantiles from the neighboring values and row offsets in ``found``."""

    def value_at(position: str) -> str:
        return f"array_max(filter(found, one -> one.before <= {position}).value)"

    targets = ", ".join(
        f"struct(last * {numer} div {denom} AS place, last * {numer} % {denom} / {denom} AS rest)"
        for numer, denom in map(Fraction.as_integer_ratio, probabilities)
    )
    lower = value_at("target.place")
    upper = value_at("target.place + 1")
    interpolated = (
        f"{lower} + if(target.rest = 0, 0, ({upper} - {lower}) * target.rest)"
    )
    return F.expr(f"transform(array({targets}), target -> {interpolated})")
