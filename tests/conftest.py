"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import time
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shelfrank.session import build_session

# The suite runs thousands of tiny jobs, so startup overhead matters more than throughput.
TINY_JOB_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))}
    temp_dir_conf["spark.local.dir"] = str(tmp_path_factory.mktemp("local"))
    session = build_session("local[*]", TINY_JOB_SETTINGS | temp_dir_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def new_shuffles(spark):
    """Return a function listing the size in bytes of each shuffle from this test still on disk."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")

    def get_shuffle_sizes() -> dict[int, int]:
        sizes = {}
        for local_dir in local_dirs.split(","):
            for path in Path(local_dir).glob("blockmgr-*/*/shuffle_*.data"):
                shuffle_id = int(path.name.split("_")[1])
                with suppress(FileNotFoundError):
                    sizes[shuffle_id] = sizes.get(shuffle_id, 0) + path.stat().st_size
        return sizes

    def get_new_shuffle_sizes() -> list[int]:
        # Spark deletes shuffle files asynchronously.
        time.sleep(0.5)
        return [
            size
            for shuffle_id, size in get_shuffle_sizes().items()
            if shuffle_id not in initial_shuffles
        ]

    initial_shuffles = get_shuffle_sizes()
    return get_new_shuffle_sizes


@pytest.fixture
def leftovers(spark, new_shuffles):
    """Report the scratch table columns and the number of shuffles that this test left on disk."""

    def list_scratch_files() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("*-scratch-*/*.parquet")
        )

    def get_scratch_columns() -> set[str]:
        return {
            name
            for path in list_scratch_files() - initial_files
            for name in pq.read_schema(path).names
        }

    initial_files = list_scratch_files()
    return SimpleNamespace(
        columns=get_scratch_columns, shuffles=lambda: len(new_shuffles())
    )


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return get_data_dir("sf0.1")
