"""The seven stages of the offline build. Each writes its outputs and returns its result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfrank.core import files
from shelfrank.core.scratch import materialize, scratch_scope
from shelfrank.models.factors import FactorModel, fit_factors
from shelfrank.models.lambdamart import TrainedRanker, fit_ranker
from shelfrank.models.trees import Ranker, score_candidates
from shelfrank.operators import (
    diagnostics,
    drift,
    encoding,
    evaluation,
    labels,
    popularity,
)
from shelfrank.operators.approximate_retrieval import approx_retrieve_candidates
from shelfrank.operators.cleaning import chronological_split
from shelfrank.operators.features import RANKER_FEATURES, ranking_dataset
from shelfrank.operators.profiling import cleaning_audit
from shelfrank.operators.retrieval import retrieve_candidates
from shelfrank.operators.sessions import SESSION_FEATURES, attach_session_signals
from shelfrank.session import run_concurrently
from shelfrank.settings import (
    CleaningSettings,
    EvaluationSettings,
    Outputs,
    RankingSettings,
    RetrievalSettings,
)
from shelfrank.sources.schemas import TRAINED_NODES
from shelfrank.sources.tables import stage_table, write_report

logger = logging.getLogger(__name__)


def clean_and_split(
    events: DataFrame, out: Outputs, settings: CleaningSettings
) -> DataFrame:
    """Write the train and test events and a cleaning audit.

    Returns the union of the train and test events, labeled by a ``split`` column.
    """
    split = chronological_split(events, settings)
    train, test, audit = run_concurrently(
        events.sparkSession,
        lambda: stage_table(split.train, f"{out.tables}/train_events"),
        lambda: stage_table(split.test, f"{out.tables}/test_events"),
        lambda: write_report(
            cleaning_audit(events, split), f"{out.reports}/cleaning_audit"
        ),
    )
    _log_report("Cleaning", audit)
    return train.withColumn("split", F.lit("train")).union(
        test.withColumn("split", F.lit("test"))
    )


def train_factors(
    interactions: DataFrame,
    build_index: Callable[[str], DataFrame],
    out: Outputs,
    settings: RetrievalSettings,
) -> FactorModel:
    """Fit and save the factor model, along with the ID mappings from ``build_index(entity)``."""

    def save_id_mapping(entity: str) -> None:
        stage_table(build_index(entity), f"{out.models}/{entity}_ids")

    model, *_ = run_concurrently(
        interactions.sparkSession,
        lambda: fit_factors(interactions, settings)[0].save(out.models),
        lambda: save_id_mapping("user"),
        lambda: save_id_mapping("item"),
    )
    return model


def train_retrieval(
    train: DataFrame, test: DataFrame, out: Outputs, settings: RetrievalSettings
) -> DataFrame:
    """Save the popular items and the factor model, and return candidates for the test users."""
    stage_table(
        popularity.popular_items(train, settings.candidates),
        f"{out.models}/popular_items",
    )
    build_index = partial(encoding.first_seen_index, train)
    retrieve = retrieve_candidates
    if settings.recall < 1:
        retrieve = partial(
            approx_retrieve_candidates, recall=settings.recall, seed=settings.seed
        )
    with scratch_scope(train.sparkSession):
        model = train_factors(
            encoding.interaction_weights(train), build_index, out, settings
        )
        user_factors = model.users.join(
            test.select("user_id").distinct(), "user_id", "left_semi"
        )
        candidates = retrieve(user_factors, model.items, settings.candidates)
        return stage_table(candidates, f"{out.tables}/retrieval_candidates")


def build_ranking_dataset(
    candidates: DataFrame,
    train: DataFrame,
    test: DataFrame,
    properties: DataFrame | None,
    out: Outputs,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return the ranking dataset, and report its size and label balance.

    Session features are added if ``features`` includes any of them.
    """
    examples = ranking_dataset(candidates.drop("rank"), train, test, properties)
    if set(features or ()) & set(SESSION_FEATURES):
        examples = attach_session_signals(examples, train, candidates)
    dataset = stage_table(examples, f"{out.tables}/ranking_dataset")
    _log_report(
        "Dataset",
        write_report(labels.dataset_stats(dataset), f"{out.reports}/dataset_stats"),
    )
    return dataset


def save_ranker(spark: SparkSession, trained: TrainedRanker, out: Outputs) -> Ranker:
    """Save the tree nodes, features and validation history, and return the reloaded ranker."""
    nodes = stage_table(trained.ranker.to_table(spark), f"{out.models}/ranker_nodes")
    features = trained.ranker.features
    files.write_json(
        spark, f"{out.models}/ranker_nodes/_features.json", {"features": features}
    )
    importance = diagnostics.feature_importance(nodes, features)
    write_report(importance, f"{out.reports}/feature_importance")
    history = {
        "kept_trees": len(trained.ranker.trees),
        "validation_ndcg": trained.history,
    }
    files.write_json(spark, f"{out.reports}/training_history.json", history)
    return Ranker.from_table(*load_ranker_artifacts(spark, out))


def load_ranker_artifacts(
    spark: SparkSession, out: Outputs
) -> tuple[DataFrame, list[str]]:
    """Load the node table and feature list written by :func:`save_ranker`."""
    nodes_path = f"{out.models}/ranker_nodes"
    features = files.read_json(spark, f"{nodes_path}/_features.json")["features"]
    return spark.read.schema(TRAINED_NODES).parquet(nodes_path), features


def train_ranker(
    dataset: DataFrame, out: Outputs, settings: RankingSettings
) -> tuple[Ranker, Column]:
    """Train a ranker on a materialized ``dataset`` and save it.

    Returns the ranker and a predicate that selects the validation users.
    """
    group_sizes = materialize(labels.group_sizes(dataset))
    is_validation = labels.random_holdout(
        group_sizes, settings.validation_share, settings.seed
    )
    features = settings.features or RANKER_FEATURES
    trained = fit_ranker(dataset, features, "label", "item_id", is_validation, settings)
    return save_ranker(dataset.sparkSession, trained, out), is_validation


def train_and_evaluate_ranker(
    dataset: DataFrame,
    test: DataFrame,
    popular_items: DataFrame,
    out: Outputs,
    settings: RankingSettings,
    k: int,
) -> DataFrame:
    """Train on a materialized ``dataset`` and return per-user metrics for all three rankings."""
    ranker, is_validation = train_ranker(dataset, out, settings)
    scored = score_candidates(dataset, ranker)
    hits = evaluation.model_hits(scored, labels.relevant_pairs(test), popular_items, k)
    metrics = evaluation.model_metrics_by_user(hits, k)
    user_metrics = stage_table(
        metrics.select(
            "user_id",
            labels.split_name(is_validation).alias("split"),
            *metrics.columns[1:],
        ),
        f"{out.tables}/ranker_evaluation",
    )
    means = evaluation.model_means(user_metrics.where(is_validation), k)
    _log_report(
        "Validation users", write_report(means, f"{out.reports}/comparison_table")
    )
    return user_metrics


def segment_report(
    scored: DataFrame,
    train: DataFrame,
    test: DataFrame,
    out: Outputs,
    settings: EvaluationSettings,
) -> DataFrame:
    """Report ranking quality and head-item exposure for cold, warm and all users."""
    head_items = popularity.head_items(train, settings.head_share)
    ground_truth = labels.relevant_pairs(test)
    metrics = evaluation.user_metrics(
        scored, "pred_score", ground_truth, head_items, settings.top_k
    )
    segments = popularity.user_segments(train, cold_max_events=settings.cold_max_events)
    report = evaluation.segment_report(metrics, segments, settings.top_k)
    return _log_report(
        "Segments", write_report(report, f"{out.reports}/segment_report")
    )


def error_analysis_report(
    dataset: DataFrame, ranker: Ranker, out: Outputs, k: int
) -> DataFrame:
    """Report missed relevant items and feature attributions for a materialized ``dataset``."""
    spark = dataset.sparkSession

    def write_failure_summary() -> DataFrame:
        missed = diagnostics.missed_items(score_candidates(dataset, ranker), k, dataset)
        failures = stage_table(missed, f"{out.tables}/missed_items")
        return write_report(
            diagnostics.failure_summary(failures), f"{out.reports}/failure_summary"
        )

    def write_shapley_summary() -> DataFrame:
        summary = diagnostics.shapley_summary(dataset, ranker)
        return write_report(summary, f"{out.reports}/shapley_summary")

    failure_summary, shapley = run_concurrently(
        spark, write_failure_summary, write_shapley_summary
    )
    sections = (
        "# Ranker error analysis",
        f"## Relevant candidates of users with no hit in their top {k}",
        _format_markdown_table(failure_summary.columns, failure_summary.collect()),
        "## Shapley contributions to the score",
        _format_markdown_table(
            shapley.columns, shapley.orderBy("importance_rank").collect()
        ),
    )
    files.write_text(
        spark, f"{out.reports}/error_analysis.md", "\n\n".join(sections) + "\n"
    )
    return _log_report("Failures", failure_summary)


def score_drift_check(
    scored: DataFrame,
    candidates: DataFrame,
    test: DataFrame,
    out: Outputs,
    num_buckets: int,
) -> DataFrame:
    """Report drift in candidate scores between earlier and later test users."""
    windows = drift.drift_windows(scored, test, ["pred_score"], candidates)
    report = drift.drift_report(windows, ["pred_score"], num_buckets).drop("feature")
    return _log_report(
        "Score drift", write_report(report, f"{out.reports}/score_drift", "json")
    )


def _log_report(title: str, report: DataFrame) -> DataFrame:
    """Log a small, materialized report and return it unchanged."""
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s\n%s", title, _format_markdown_table(report.columns, report.collect())
        )
    return report


def _format_markdown_table(columns: Sequence[str], rows: Sequence[Row]) -> str:
    def format_row(values: Sequence) -> str:
        cells = (
            f"{value:.6g}" if isinstance(value, float) else str(value)
            for value in values
        )
        return f"| {' | '.join(cells)} |"

    return "\n".join(map(format_row, [columns, ["---"] * len(columns), *rows]))
