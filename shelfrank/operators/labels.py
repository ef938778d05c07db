"""Ground truth and candidate labels derived from user interactions in the holdout period."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.quantiles import order_statistic
from shelfrank.core.skew import lookup_join


def relevant_pairs(test: DataFrame) -> DataFrame:
    """Return each user-item pair in the test period with its max event weight (nullable)."""
    return test.groupBy("user_id", "item_id").agg(
        F.max("event_weight").alias("max_weight")
    )


def relevant_counts(truth: DataFrame) -> DataFrame:
    """Count the relevant items per user."""
    return truth.groupBy("user_id").agg(F.count("*").alias("relevant_items"))


def ground_truth(test: DataFrame) -> DataFrame:
    """Return the relevant user-item pairs joined with each user's relevant item count."""
    truth = relevant_pairs(test)
    return lookup_join(truth, relevant_counts(truth), "user_id", "inner")


def label_candidates(candidates: DataFrame, truth: DataFrame) -> DataFrame:
    """Add a binary ``label`` and a graded ``relevance``. Pairs never retrieved are not added."""
    positives = truth.selectExpr(
        "user_id", "item_id", "1 AS label", "int(max_weight) AS relevance"
    )
    joined = candidates.join(positives, ["user_id", "item_id"], "left")
    return joined.fillna(0, ["label", "relevance"])


def group_sizes(df: DataFrame) -> DataFrame:
    """Count the rows in each query group (one group per user)."""
    return df.groupBy("user_id").agg(F.count("*").alias("group_size"))


def dataset_stats(labeled: DataFrame) -> DataFrame:
    """Summarize label balance and group sizes in one row, as a check before training a ranker."""
    groups = labeled.groupBy("user_id").agg(
        F.count("*").alias("size"), F.sum("label").alias("hits")
    )
    return groups.agg(
        F.expr("coalesce(sum(size), 0) AS row_count"),
        F.expr("coalesce(sum(hits), 0) AS positives"),
        F.expr("sum(hits) / sum(size) AS positive_rate"),
        F.count("*").alias("user_count"),
        labeled.select(F.count_distinct("item_id")).scalar().alias("item_count"),
        F.expr("count_if(hits > 0) AS users_with_positive"),
        F.min("size").alias("min_group_size"),
        F.avg("size").alias("mean_group_size"),
        F.max("size").alias("max_group_size"),
    )


def random_holdout(users: DataFrame, fraction: float, seed: int) -> Column:
    """Return a ``user_id`` predicate matching exactly ``floor(n * fraction)`` of the ``n`` users.

    Hashing a 64-bit id with a fixed seed is a permutation, so the users with the lowest hashes are
    an unbiased sample without ties. The predicate can split any table by user without a join.
    """
    user_hash = F.xxhash64(F.lit(seed), F.col("user_id").cast("long"))
    return _in_lowest_fraction(users, user_hash, Fraction(str(fraction)))


def ordered_holdout(users: DataFrame, fraction: float) -> Column:
    """Return a predicate matching all but the ``floor(n * (1 - fraction))`` lowest user ids."""
    return ~_in_lowest_fraction(users, F.col("user_id"), 1 - Fraction(str(fraction)))


def split_name(is_validation: Column) -> Column:
    """Return the split name, ``validation`` or ``train``."""
    return F.when(is_validation, "validation").otherwise("train")


def _in_lowest_fraction(
    users: DataFrame, sort_key: Column, fraction: Fraction
) -> Column:
    cutoff = order_statistic(users, sort_key, lambda count: int(count * fraction) - 1)
    return F.lit(False) if cutoff is None else sort_key <= cutoff
