"""Point-in-time aggregates over each key's history, computed without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.core.scratch import materialize
from shelfrank.core.skew import hot_keys, repartition_by_size, lookup_join
from shelfrank.functions.numeric import floor_div


def with_prior_aggregates(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    sum_cols: Sequence[str],
    max_cols: Sequence[str],
    period: int,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the :func:`compute_prior_aggregates` columns for each row's ``key`` and ``time``.

    ``df`` should be materialized and ``key`` must be non-null. Non-skewed keys need one shuffle and
    one window over the union of both inputs. Only hot keys are split into time buckets. They are
    detected by scanning ``history_df``, or a cheaper ``probe`` DataFrame with the same keys.
    """
    keys_df = df.select(key).union((history_df if probe is None else probe).select(key))
    hot_values = hot_keys(keys_df, key)
    is_hot = F.col(key).isin(hot_values)
    query_df = df.select(
        key, "time", F.struct(*df.drop(key, "time").columns).alias("asking")
    )
    union_df = history_df.select(key, "time", *sum_cols, *max_cols).unionByName(
        query_df, allowMissingColumns=True
    )
    key_window = Window.partitionBy(key).orderBy("time", F.isnull("asking"))
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    has_time = F.isnotnull("time")
    agg_exprs = {
        name: F.zeroifnull(F.sum(name).over(running_window)) for name in sum_cols
    }
    agg_exprs |= {name: F.max(name).over(running_window) for name in max_cols}
    non_skewed_df = (
        repartition_by_size(union_df.where(~is_hot), keys_df.count(), key)
        .withColumns({name: F.when(has_time, expr) for name, expr in agg_exprs.items()})
        .where("asking IS NOT NULL")
        .select(key, "time", "asking.*", *agg_exprs)
    )
    if not hot_values:
        return non_skewed_df
    hot_aggs_df = compute_prior_aggregates(
        df.where(is_hot), history_df.where(is_hot), key, sum_cols, max_cols, period
    )
    return non_skewed_df.unionByName(
        lookup_join(df.where(is_hot), hot_aggs_df, [key, "time"])
    )


def compute_prior_aggregates(
    query_df: DataFrame,
    history_df: DataFrame,
    key: str,
    sum_cols: Sequence[str],
    max_cols: Sequence[str],
    period: int,
) -> DataFrame:
    """Aggregate the strictly earlier history for each distinct ``key, time`` in ``query_df``.

    With no earlier history, sums are 0 and maxima are null. Both inputs are merged into a timeline
    with one row per key and integer time, then split into time buckets of length ``period``. One
    window runs within each bucket and another over a key's bucket totals, so no task has to sort
    all the rows of a hot key.
    """
    agg_funcs = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(max_cols, F.max)
    agg_exprs = [
        func(name).alias(name) for name, func in (agg_funcs | {"asked": F.max}).items()
    ]
    flagged_df = query_df.select(key, "time", F.lit(True).alias("asked"))
    union_df = history_df.select(key, "time", *agg_funcs).unionByName(
        flagged_df, allowMissingColumns=True
    )
    time_bucket = floor_div(F.col("time"), period)
    timeline_df = materialize(
        union_df.groupBy(key, "time").agg(*agg_exprs).withColumn("stretch", time_bucket)
    )

    def aggregate_preceding(
        df: DataFrame, keys: list[str], order_col: str, suffix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_aggs = (
            func(name).over(window).alias(name + suffix)
            for name, func in agg_funcs.items()
        )
        return (
            df.select(*keys, order_col, "asked", *running_aggs)
            .where("asked")
            .drop("asked")
        )

    within_bucket_df = aggregate_preceding(timeline_df, [key, "stretch"], "time", "")
    prior_buckets_df = aggregate_preceding(
        timeline_df.groupBy(key, "stretch").agg(*agg_exprs),
        [key],
        "stretch",
        "_carried",
    )
    return lookup_join(
        within_bucket_df, prior_buckets_df, [key, "stretch"], "inner"
    ).select(
        key,
        "time",
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"{name}_carried")).alias(name)
            for name in sum_cols
        ),
        *(F.greatest(name, f"{name}_carried").alias(name) for name in max_cols),
    )
