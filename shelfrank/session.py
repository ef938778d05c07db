"""SparkSession helpers for configuration, parallelism and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``spark-submit`` supplies the master."""
    builder = SparkSession.builder.appName("shelfrank")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def without_adaptive_execution(spark: SparkSession) -> SparkSession:
    """Clone the session with adaptive query execution (AQE) disabled.

    Iterative jobs that manage their own partitioning gain nothing from re-planning after every
    stage, and would incur that overhead hundreds of times. The original session is unchanged.
    """
    return _clone_session(spark, "spark.sql.adaptive.enabled", "false")


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Clone the session so that shuffle files are deleted as soon as each query finishes.

    Otherwise they remain until the driver runs garbage collection, and accumulate in iterative
    jobs. Intended for jobs that materialize each result. The original session is unchanged.
    """
    return _clone_session(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def with_high_compression(spark: SparkSession) -> SparkSession:
    """Clone the session with zstd Parquet compression, for jobs that rewrite their input."""
    return _clone_session(spark, "spark.sql.parquet.compression.codec", "zstd")


def _clone_session(
    spark: SparkSession, override_key: str, override_value: str
) -> SparkSession:
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # Core configs passed to a running session can't be copied; the SparkContext value applies.
        with suppress(AnalysisException):
            clone.conf.set(key, value)
    clone.conf.set(override_key, override_value)
    return clone


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the task count closest to the slot count with ``min_rows`` to ``max_rows`` each."""
    return max(
        min(task_slots(spark), num_rows // min_rows), math.ceil(num_rows / max_rows), 1
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
