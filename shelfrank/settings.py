"""Offline build settings, their defaults and YAML config parsing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

import yaml

from shelfrank.functions.events import EVENT_WEIGHTS

DEFAULT_TOP_K = 10
MAX_TOP_K = 100


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CleaningSettings:
    """Per-user event count limits, train/test split ratio and event weights."""

    min_events: int = 2
    max_events: int = 500
    train_share: float = 0.85
    event_weights: Mapping[str, float] = field(default_factory=EVENT_WEIGHTS.copy)

    def __post_init__(self) -> None:
        _require(
            self.min_events <= self.max_events, "min_events must not exceed max_events."
        )
        _require(0 < self.train_share < 1, "train_share must lie between 0 and 1.")


@dataclass(frozen=True)
class RetrievalSettings:
    """Factor model hyperparameters and the length of the candidate and popularity lists.

    A ``recall`` below 1 enables approximate retrieval, which searches fewer items and finds roughly
    that fraction of the exact candidates.
    """

    candidates: int = 100
    recall: float = 1.0
    factors: int = 64
    regularization: float = 0.05
    iterations: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("candidates", "factors", "regularization", "iterations"):
            _require(getattr(self, name) > 0, f"{name} must be positive.")
        _require(0 < self.recall <= 1, "recall must be above 0 and at most 1.")


@dataclass(frozen=True)
class RankingSettings:
    """LambdaMART hyperparameters.

    Training optimizes full-list NDCG, with early stopping on NDCG at ``stop_depth``.

    ``features`` defaults to the 14 standard features and may also include session features.
    ``leaf_penalty`` is the L2 regularization term added to each leaf's Hessian sum. Users whose
    labels are all equal produce no gradients; with ``count_uniform_lists`` their rows still count
    towards a leaf's size.
    """

    features: tuple[str, ...] | None = None
    max_trees: int = 150
    learning_rate: float = 0.05
    max_leaves: int = 31
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    patience: int = 50
    validation_share: float = 0.2
    leaf_penalty: float = 1.0
    count_uniform_lists: bool = False
    trees_at_once: int = 16
    tracked_depths: tuple[int, ...] = (5, 10, 20)
    stop_depth: int = 10
    bins: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        for name in (
            "max_trees",
            "learning_rate",
            "min_leaf_rows",
            "patience",
            "trees_at_once",
        ):
            _require(getattr(self, name) > 0, f"{name} must be positive.")
        _require(self.max_leaves >= 2, "max_leaves must be at least 2.")
        _require(3 <= self.bins <= 256, "bins must lie between 3 and 256.")
        _require(
            0 < self.feature_share <= 1, "feature_share must be above 0 and at most 1."
        )
        _require(
            0 <= self.validation_share < 1,
            "validation_share must be from 0 to below 1.",
        )
        _require(
            self.stop_depth in self.tracked_depths,
            "stop_depth must be a tracked depth.",
        )
        _require(self.leaf_penalty >= 0, "leaf_penalty must not be negative.")
        _require(
            self.features is None or len(self.features) > 0,
            "features must not be empty.",
        )


@dataclass(frozen=True)
class EvaluationSettings:
    """Top-k cutoff, cold-user threshold, head-item fraction and drift bucket count for reports."""

    top_k: int = 10
    cold_max_events: int = 5
    head_share: float = 0.2
    drift_buckets: int = 10

    def __post_init__(self) -> None:
        _require(self.top_k > 0, "top_k must be positive.")
        _require(0 <= self.head_share <= 1, "head_share must lie between 0 and 1.")
        _require(self.drift_buckets >= 2, "drift_buckets must be at least 2.")


@dataclass(frozen=True)
class ServingSettings:
    """Default top-k for requests and the user ID ranges excluded from personalization.

    IDs at or below ``cold_ids_up_to`` and at or above ``cold_ids_from`` are reserved for anonymous
    and test traffic; ``None`` disables that bound. ``default_items`` is the fallback when there are
    no popular items.
    """

    default_top_k: int = DEFAULT_TOP_K
    cold_ids_up_to: int | None = 0
    cold_ids_from: int | None = 900_000_000
    default_items: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        _require(
            1 <= self.default_top_k <= MAX_TOP_K,
            f"default_top_k must be 1 to {MAX_TOP_K}.",
        )


@dataclass(frozen=True)
class Inputs:
    """Paths to the clickstream and optional item properties, both ``parquet`` or both ``csv``.

    ``requests`` is a Parquet table of requests to serve once the build is published.
    """

    events: str
    item_properties: str | None = None
    format: str = "parquet"
    requests: str | None = None

    def __post_init__(self) -> None:
        _require(
            self.format in ("parquet", "csv"),
            "The input format must be parquet or csv.",
        )


@dataclass(frozen=True)
class Outputs:
    """Output directories for a job's tables, models and reports."""

    tables: str
    models: str
    reports: str

    @classmethod
    def under(cls, base_dir: str) -> Outputs:
        """Return output paths that are subdirectories of ``base_dir``."""
        return cls(f"{base_dir}/tables", f"{base_dir}/models", f"{base_dir}/reports")


@dataclass(frozen=True)
class BuildConfig:
    """Complete configuration for an offline build."""

    inputs: Inputs
    outputs: Outputs
    cleaning: CleaningSettings = field(default_factory=CleaningSettings)
    retrieval: RetrievalSettings = field(default_factory=RetrievalSettings)
    ranking: RankingSettings = field(default_factory=RankingSettings)
    evaluation: EvaluationSettings = field(default_factory=EvaluationSettings)
    serving: ServingSettings = field(default_factory=ServingSettings)


_SECTIONS = {
    "inputs": Inputs,
    "outputs": Outputs,
    "cleaning": CleaningSettings,
    "retrieval": RetrievalSettings,
    "ranking": RankingSettings,
    "evaluation": EvaluationSettings,
    "serving": ServingSettings,
}


def parse_config(text: str) -> BuildConfig:
    """Parse a YAML configuration, raising ``ValueError`` on unknown sections or keys."""
    raw_config = yaml.safe_load(text) or {}
    for name in ("inputs", "outputs"):
        _require(name in raw_config, f"The configuration needs a section {name!r}.")
    sections = {}
    for name, values in raw_config.items():
        _require(name in _SECTIONS, f"Unknown configuration section {name!r}.")
        unknown_keys = set(values or ()) - {
            option.name for option in fields(_SECTIONS[name])
        }
        _require(
            not unknown_keys,
            f"Unknown keys in section {name!r}: {sorted(unknown_keys)}.",
        )
        options = {
            k: tuple(v) if isinstance(v, list) else v for k, v in (values or {}).items()
        }
        sections[name] = _SECTIONS[name](**options)
    return BuildConfig(**sections)
