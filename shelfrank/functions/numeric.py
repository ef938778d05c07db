"""Rounding, integer division and literal helpers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in double precision, matching NumPy."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact 64-bit floor division, including for negative values."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def sparsity(events: str, users: str, items: str) -> Column:
    """Return ``1 - events / (users * items)``. Repeated events count, so it can be negative."""
    return F.expr(f"1 - try_divide({events}, double({users}) * {items})")


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double({name})' for name in columns)})")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
