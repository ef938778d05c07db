"""Deduplication for logs with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def deduplicate_records(
    df: DataFrame, id_col: str, *columns: Column | str
) -> DataFrame:
    """Return ``id_col`` and ``columns`` once per record, assuming duplicates are exact copies.

    Projecting first reduces shuffle size, and partial aggregation drops duplicates map-side.
    """
    return df.select(id_col, *columns).distinct()
