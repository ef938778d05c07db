"""Test helpers for comparing job output with reference results and inspecting query plans."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.sources.schemas import INPUT_TABLES
from shelfrank.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``, single-threaded for determinism."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in INPUT_TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-11, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by their columns from left to right with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows its Parquet scans decoded after pruning."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return total


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
