"""Atomically publish a set of tables as an immutable, numbered version.

Each publish writes to a new directory and commits by writing a manifest there. Nothing is ever
overwritten, so readers keep a consistent snapshot regardless of later or failed publishes. Old
versions are not cleaned up automatically; they can be deleted once they have no readers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.core import files
from shelfrank.session import run_concurrently
from shelfrank.sources.sharded_table import ShardPart, ShardedTable
from shelfrank.sources.tables import stage_table


class KeyedTableSpec(NamedTuple):
    """A table to publish for lookups by ``key``, sharded at the given ``level``."""

    rows: DataFrame
    key: str
    level: int


@dataclass(frozen=True)
class Publication:
    """The tables and metadata (``notes``) of a published version. Version 0 is empty.

    Tables published with a key are also available in ``lookups``.
    """

    version: int = 0
    notes: dict[str, object] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    lookups: dict[str, ShardedTable] = field(default_factory=dict)


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame | KeyedTableSpec],
    **notes: object,
) -> Publication:
    """Publish ``tables`` as the next version under ``root`` and return the reloaded result."""
    version = max(files.glob_numbered_paths(spark, f"{root}/version-*"), default=0) + 1
    while not files.create_if_absent(spark, f"{_version_path(root, version)}/_CLAIMED"):
        version += 1
    version_dir = _version_path(root, version)
    writes = (
        partial(_write, spark, version_dir, name, table)
        for name, table in tables.items()
    )
    table_metadata = dict(zip(tables, run_concurrently(spark, *writes)))
    files.write_json(
        spark,
        f"{version_dir}/manifest.json",
        {"notes": notes, "tables": table_metadata},
    )
    return load_publication(spark, root, version)


def load_publication(
    spark: SparkSession, root: str, version: int | None = None
) -> Publication:
    """Load ``version`` (the latest by default) with its saved schemas, skipping missing tables."""
    found_version, manifest = next(
        _iter_manifests(spark, root, (version or math.inf) + 1), (0, None)
    )
    if version and found_version != version:
        raise FileNotFoundError(f"There is no complete version {version} in {root}.")
    if manifest is None:
        return Publication()
    version_dir = _version_path(root, found_version)
    result = Publication(found_version, manifest["notes"])
    for name, metadata in manifest["tables"].items():
        if not files.exists(spark, f"{version_dir}/{name}"):
            continue
        if "key" in metadata:
            parts = [ShardPart(*part) for part in metadata["parts"]]
            sharded = ShardedTable(
                spark, version_dir, metadata["schema"], [metadata["key"]], parts
            )
            result.lookups[name], result.tables[name] = sharded, sharded.scan()
        else:
            result.tables[name] = spark.read.schema(metadata["schema"]).parquet(
                f"{version_dir}/{name}"
            )
    return result


def history(spark: SparkSession, root: str) -> Iterator[tuple[int, dict]]:
    """Iterate over ``(version, notes)`` for each committed version, latest first."""
    return (
        (version, manifest["notes"])
        for version, manifest in _iter_manifests(spark, root)
    )


def _write(
    spark: SparkSession, home: str, name: str, table: DataFrame | KeyedTableSpec
) -> dict:
    """Write a table to the version directory ``home`` and return its manifest entry."""
    if not isinstance(table, KeyedTableSpec):
        return {"schema": stage_table(table, f"{home}/{name}").schema.toDDL()}
    empty_table = ShardedTable(
        spark, home, table.rows.schema.toNullable().toDDL(), [table.key]
    )
    parts = empty_table.appended(table.rows, name, table.level).parts
    return {"schema": empty_table.schema, "key": table.key, "parts": parts}


def _version_path(root: str, version: int) -> str:
    return f"{root}/version-{version:06}"


def _iter_manifests(
    spark: SparkSession, root: str, before: float = math.inf
) -> Iterator[tuple[int, dict]]:
    return files.iter_numbered_json(spark, f"{root}/version-*/manifest.json", before)
