"""DuckDB reference queries for every job whose output can be expressed in SQL.

Tests compare job output against these independent implementations. Each file contains one query
over the input tables, and may declare dependencies on other files with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from importlib import resources


def has_query(name: str) -> bool:
    """Return whether a query with the given name exists."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def build_query(name: str) -> str:
    """Build a self-contained query, including its dependencies as common table expressions."""
    sql_by_name: dict[str, str] = {}

    def load_query(query_name: str) -> None:
        sql = (resources.files(__name__) / f"{query_name}.sql").read_text(
            encoding="utf-8"
        )
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                load_query(dependency)
        sql_by_name.setdefault(query_name, sql)

    load_query(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
