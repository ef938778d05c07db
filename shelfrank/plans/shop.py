"""Input tables in a shop's data directory, and the derived tables shared by most jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core import files
from shelfrank.core.scratch import materialize, create_temp_folder
from shelfrank.models.trees import Ranker, score_candidates
from shelfrank.operators.cleaning import (
    TimeSplit,
    chronological_split,
    normalize_events,
)
from shelfrank.operators.features import RANKER_FEATURES, ranking_dataset
from shelfrank.operators.labels import relevant_pairs
from shelfrank.operators.popularity import popular_items
from shelfrank.operators.sessions import attach_session_signals
from shelfrank.plans.serving_store import ServingStore
from shelfrank.settings import CleaningSettings, Outputs
from shelfrank.sources.schemas import ITEM_PROPERTIES, TRAINED_NODES
from shelfrank.sources.tables import read_optional, read_table, table_path

_SPLIT_TABLES = ("train_events", "test_events")
_RANKING_DATASET_TABLE = "ranking_dataset"

_reused_tables: ContextVar[dict[str, DataFrame] | None] = ContextVar(
    "reused", default=None
)


@contextmanager
def reusing(spark: SparkSession, tables_dir: str) -> Iterator[None]:
    """Make jobs in this context read materialized tables instead of cleaning the raw log again.

    ``tables_dir`` must contain ``train_events`` and ``test_events`` from ``clean_and_split``, and
    may contain ``ranking_dataset`` from ``build_ranking_dataset``. The caller must ensure they were
    built from the jobs' input data. A missing split or a partially written table raises an error.
    """
    optional_tables = (
        [_RANKING_DATASET_TABLE]
        if files.exists(spark, f"{tables_dir}/{_RANKING_DATASET_TABLE}")
        else []
    )
    paths = {
        name: f"{tables_dir}/{name}" for name in (*_SPLIT_TABLES, *optional_tables)
    }
    for path in paths.values():
        if not files.exists(spark, f"{path}/_SUCCESS"):
            raise FileNotFoundError(f"There is no completely written table at {path}.")
    token = _reused_tables.set(
        {name: spark.read.parquet(path) for name, path in paths.items()}
    )
    try:
        yield
    finally:
        _reused_tables.reset(token)


def resolve_outputs(spark: SparkSession, output_dir: str | None) -> Outputs:
    """Return a job's output paths under ``output_dir``, or a temporary directory for this run."""
    return Outputs.under(output_dir or create_temp_folder(spark, "output"))


class ShopTables:
    """Lazily built tables, so a job computes only those it needs and cleans the log only once."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._stored = _reused_tables.get() or {}

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a raw input table by name."""
        return read_table(self.spark, self.data_dir, name, spread)

    @property
    def events(self) -> DataFrame:
        """The raw event log, with its ID columns renamed."""
        return normalize_events(self.table("shop_events"))

    @property
    def properties(self) -> DataFrame:
        """The item properties, or an empty DataFrame if the table is missing."""
        path = table_path(self.data_dir, "item_properties")
        return read_optional(self.spark, path, ITEM_PROPERTIES)

    @cached_property
    def split(self) -> TimeSplit:
        """The cleaned event log and its chronological train/test split."""
        return chronological_split(self.events, CleaningSettings())

    @property
    def train(self) -> DataFrame:
        """The cleaned events in the training period."""
        return self._stored["train_events"] if self._stored else self.split.train

    @property
    def test(self) -> DataFrame:
        """The cleaned events in the test period, limited to users with training events."""
        return self._stored["test_events"] if self._stored else self.split.test

    @property
    def truth(self) -> DataFrame:
        """The ground-truth user-item pairs from the test period."""
        return relevant_pairs(self.test)

    @property
    def popular(self) -> DataFrame:
        """The most popular items in the training period."""
        return popular_items(self.train)

    @property
    def dataset(self) -> DataFrame:
        """The ranking dataset: the candidate pool with labels and ranker features."""
        if _RANKING_DATASET_TABLE in self._stored:
            return self._stored[_RANKING_DATASET_TABLE]
        candidates = self.table("candidate_pool", spread=True)
        return ranking_dataset(candidates, self.train, self.test, self.properties)

    @cached_property
    def stored_dataset(self) -> DataFrame:
        """The materialized ranking dataset, for jobs that read it repeatedly."""
        return (
            self.dataset
            if _RANKING_DATASET_TABLE in self._stored
            else materialize(self.dataset)
        )

    @property
    def session_dataset(self) -> DataFrame:
        """The ranking dataset with signals from each user's last training session."""
        return attach_session_signals(
            self.dataset, self.train, self.table("candidate_pool")
        )

    @property
    def factors(self) -> tuple[DataFrame, DataFrame]:
        """The stored user and item factors."""
        return self.table("user_factors", spread=True), self.table("item_factors")

    @property
    def ranker_nodes(self) -> DataFrame:
        """The stored ranker's tree nodes, including default split directions for nulls, if any."""
        path = table_path(self.data_dir, "ranker_nodes")
        return self.spark.read.schema(TRAINED_NODES).parquet(path)

    @cached_property
    def ranker(self) -> Ranker:
        """The stored ranker."""
        return Ranker.from_table(self.ranker_nodes, RANKER_FEATURES)

    @property
    def scored(self) -> DataFrame:
        """The ranking dataset scored by the stored ranker."""
        return score_candidates(self.dataset, self.ranker)

    @cached_property
    def candidate_count(self) -> int:
        """The number of rows in the candidate pool."""
        return self.table("candidate_pool").count()

    @property
    def store(self) -> ServingStore:
        """An unsaved serving store with the artifacts needed to serve requests."""
        artifacts = self.dataset, self.ranker_nodes, self.popular
        return ServingStore(
            self.spark, *artifacts, candidate_count=self.candidate_count
        )
