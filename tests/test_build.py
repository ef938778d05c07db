"""Test the offline build: configuration, CLI, reuse of completed stages and restarts."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
import yaml

from shelfrank.cli import main
from shelfrank.operators import labels, serving
from shelfrank.operators.features import RANKER_FEATURES
from shelfrank.plans import stages
from shelfrank.settings import BuildConfig, Inputs, Outputs, parse_config
from tests.comparison import to_sorted_tuples

FEATURES = [*RANKER_FEATURES, "session_event_count"]


@pytest.fixture(scope="module")
def config_file(small_shop, tmp_path_factory) -> Path:
    """Export the small shop dataset to CSV and write a config for a fast build from it."""
    build_dir = tmp_path_factory.mktemp("build")
    exports = {
        "shop_events": "timestamp_ms AS timestamp, visitorid, event, itemid, transactionid",
        "item_properties": "timestamp_ms AS timestamp, itemid, property, property_value AS value",
    }
    for name, columns in exports.items():
        rows = duckdb.sql(
            f"SELECT {columns} FROM '{small_shop}/{name}.parquet' ORDER BY seq"
        )
        rows.write_csv(f"{build_dir}/{name}.csv")
    raw_config = {
        "inputs": {
            "events": f"{build_dir}/shop_events.csv",
            "item_properties": f"{build_dir}/item_properties.csv",
            "format": "csv",
            "requests": f"{build_dir}/requests",
        },
        "outputs": {
            kind: f"{build_dir}/{kind}" for kind in ("tables", "models", "reports")
        },
        "retrieval": {"candidates": 25, "recall": 0.9, "factors": 8, "iterations": 2},
        "ranking": {"max_trees": 4, "max_leaves": 4, "features": FEATURES},
        "serving": {"default_top_k": 3, "cold_ids_up_to": None},
    }
    path = build_dir / "build.yaml"
    path.write_text(yaml.safe_dump(raw_config))
    return path


@pytest.fixture(scope="module")
def config(spark, config_file) -> BuildConfig:
    """Run the build once through the CLI and return the parsed config."""
    main(["build", "--config", str(config_file)])
    return parse_config(config_file.read_text())


def read_build_status(config: BuildConfig) -> dict:
    return json.loads(Path(config.outputs.reports, "build_status.json").read_text())


def get_executed_stages(action, config: BuildConfig) -> list[str]:
    before = read_build_status(config)["stages"]
    action()
    return [
        name
        for name, record in read_build_status(config)["stages"].items()
        if record != before[name]
    ]


def test_example_config_matches_defaults():
    example_config = parse_config(
        (Path(__file__).parents[1] / "build.example.yaml").read_text()
    )
    inputs = Inputs("data/shop_events.parquet", "data/item_properties.parquet")
    inputs = replace(inputs, requests="data/recommend_requests.parquet")
    assert example_config == BuildConfig(inputs, Outputs.under("out"))


@pytest.mark.parametrize(
    "mistake", ["rankin: {}", "ranking: {max_tree: 3}", "cleaning: {train_share: 1.5}"]
)
def test_invalid_config_raises_value_error(mistake):
    minimal_yaml = "inputs: {events: e}\noutputs: {tables: t, models: m, reports: r}\n"
    assert parse_config(minimal_yaml).inputs.events == "e"
    with pytest.raises(ValueError):
        parse_config(minimal_yaml + mistake)
