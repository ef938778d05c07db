"""Jobs that evaluate rankings offline against held-out user interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core.scratch import materialize
from shelfrank.operators import diagnostics, evaluation, popularity
from shelfrank.plans import stages
from shelfrank.plans.shop import ShopTables, resolve_outputs
from shelfrank.settings import EvaluationSettings
from shelfrank.sources.tables import write_report


def evaluate_popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top-10 popularity baseline on all returning users."""
    shop = ShopTables(spark, data_dir)
    return evaluation.popularity_baseline(shop.truth, shop.popular)


def retrieval_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate recall@k at several cutoffs, which is the upper bound for any ranker."""
    shop = ShopTables(spark, data_dir)
    return evaluation.recall_by_depth(shop.table("candidate_pool"), shop.truth)


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics and head-item exposure for each user's top 10 in retrieval order."""
    shop = ShopTables(spark, data_dir)
    candidates = shop.table("candidate_pool")
    head_items = popularity.head_items(shop.train)
    return evaluation.user_metrics(
        candidates, "retrieval_score", shop.truth, head_items
    )


def scored_list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reciprocal rank and average precision at 10 from judgments and logged scores."""
    graded_candidates = ShopTables(spark, data_dir).table("graded_candidates")
    return evaluation.scored_list_metrics(graded_candidates, "als_score")


def graded_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's NDCG at 5, 10 and 20 from graded relevance and logged scores."""
    return evaluation.graded_ndcg(
        ShopTables(spark, data_dir).table("graded_candidates"), "als_score"
    )


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare popularity, retrieval order and the stored ranker, overall and by activity band."""
    shop = ShopTables(spark, data_dir)
    hits = evaluation.model_hits(shop.scored, shop.truth, shop.popular)
    comparison = evaluation.compare_models(hits, popularity.user_segments(shop.train))
    return write_report(
        comparison, f"{resolve_outputs(spark, output_dir).reports}/model_comparison"
    )


def segment_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the stored ranker's metrics and head-item exposure for cold, warm and all users."""
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    return stages.segment_report(
        shop.scored, shop.train, shop.test, out, EvaluationSettings()
    )


def missed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List relevant candidates outside the stored ranker's top k, for users with no hits."""
    shop = ShopTables(spark, data_dir)
    return diagnostics.missed_items(shop.scored, probe=shop.table("candidate_pool"))


def failure_root_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify the feature that kept each missed item out of the top 10, and flag low support."""
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    causes = materialize(diagnostics.root_causes(materialize(shop.scored), shop.ranker))
    head_items = popularity.head_items(shop.train)
    flagged_causes = materialize(
        diagnostics.flag_thin_evidence(causes, shop.train, head_items)
    )
    write_report(
        diagnostics.cause_summary(flagged_causes), f"{out.reports}/failure_root_causes"
    )
    return flagged_causes


def error_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the stored ranker's missed relevant items and the features driving its scores."""
    shop = ShopTables(spark, data_dir)
    out = resolve_outputs(spark, output_dir)
    dataset = shop.stored_dataset
    return stages.error_analysis_report(
        dataset, shop.ranker, out, EvaluationSettings().top_k
    )
