"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table there truncates its lineage and lets it survive executor loss. Tables are stored as
Parquet rather than RDD checkpoints, so downstream steps keep column pruning, predicate pushdown and
accurate size statistics.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core import files
from shelfrank.session import with_shuffle_cleanup

# Optional scratch directory for local sessions that have no checkpoint directory configured.
LOCAL_SCRATCH_ENV_VAR = "SHELFRANK_LOCAL_SCRATCH"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, never a temporary folder of one machine.

    A local session may go without, and then uses the environment's choice or else its warehouse.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir and sc.master.startswith("local"):
        root_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not root_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/shelfrank-{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the scratch root that is deleted on application exit."""
    path = new_scratch_path(spark, label)
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back in ``reader_session`` or its own session.

    The data is deleted when the enclosing :func:`scratch_scope` exits, or else on application exit.
    """
    return _register_in_scope(*_store(reader_session or df.sparkSession, df))


def materialize_scoped(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_fn`` and delete its intermediate scratch tables."""
    with scratch_scope(spark):
        materialized_df, path = _store(spark, build_fn())
    return _register_in_scope(materialized_df, path)


def _register_in_scope(materialized_df: DataFrame, path: str) -> DataFrame:
    if (paths := _scoped_paths.get()) is not None:
        paths.append(path)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit, e.g. after each micro-batch."""
    paths = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            files.remove_own_folder(spark, path)


def materialize_with_shuffle_cleanup(
    spark: SparkSession, build_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run :func:`materialize_scoped`, passing ``build_fn`` a session with shuffle file cleanup."""
    return materialize_scoped(spark, lambda: build_fn(with_shuffle_cleanup(spark)))


class IterationState:
    """Checkpointed state of an iterative job. Each new checkpoint deletes the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_path = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous state, and return the stored copy."""
        materialized_df, path = _store(self._spark, df)
        self.release()
        self._own_path = path
        return materialized_df

    def finish(self, df: DataFrame) -> DataFrame:
        """Checkpoint the final state, with the same lifetime as a :func:`materialize` result."""
        materialized_df = _register_in_scope(self.advance(df), self._own_path)
        self._own_path = None
        return materialized_df

    def release(self) -> None:
        """Delete the current checkpoint."""
        if self._own_path is not None:
            files.remove_own_folder(self._spark, self._own_path)
        self._own_path = None


def _store(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, str]:
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path), path
