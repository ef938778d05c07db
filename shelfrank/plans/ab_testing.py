"""Jobs that set up and analyze an A/B test of two recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.scratch import materialize
from shelfrank.operators import experiments, rollout
from shelfrank.operators.popularity import head_items
from shelfrank.plans.shop import ShopTables
from shelfrank.settings import CleaningSettings


def assign_variants(
    spark: SparkSession, data_dir: str, salt: str = ":rerank_v2"
) -> DataFrame:
    """Assign every non-bot visitor to a stable bucket, and to an arm in each phase."""
    events = ShopTables(spark, data_dir).events
    return experiments.assign_variants(events, salt, CleaningSettings().max_events)


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-through, cart rate, conversion and order value for each arm."""
    return experiments.experiment_metrics(
        _load_impression_outcomes(ShopTables(spark, data_dir))
    )


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the treatment changes clicks, cart adds and purchases, and whether to abort."""
    return experiments.experiment_significance(
        _load_impression_outcomes(ShopTables(spark, data_dir))
    )


def experiment_rollout_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each day whether to ramp, hold, continue, abort, ship or keep control."""
    tables = ShopTables(spark, data_dir)
    return rollout.rollout_decisions(
        tables.table("impressions"), tables.table("impression_actions")
    )


def experiment_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each arm has enough sessions to detect an 8% lift in cart conversion."""
    sessions = experiments.session_outcomes(
        _load_impression_outcomes(ShopTables(spark, data_dir))
    )
    return experiments.experiment_power(materialize(sessions))


def bounce_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an arm whose bounce rate exceeds the control's by more than 0.5 percentage points."""
    sessions = experiments.session_outcomes(
        _load_impression_outcomes(ShopTables(spark, data_dir))
    )
    return experiments.bounce_guardrail(materialize(sessions))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalog coverage for each arm, and flag a drop in long-tail exposure."""
    tables = ShopTables(spark, data_dir)
    return experiments.catalog_coverage(
        tables.table("impressions"), head_items(tables.train)
    )


def _load_impression_outcomes(tables: ShopTables) -> DataFrame:
    actions = tables.table("impression_actions")
    return experiments.impression_outcomes(tables.table("impressions"), actions)
