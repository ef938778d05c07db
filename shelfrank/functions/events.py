"""Click log event types, their weights and funnel metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"

# Implicit feedback weights per event type, and a steeper scale for matrix factorization confidence.
EVENT_WEIGHTS = {VIEW: 1.0, CART: 2.0, PURCHASE: 3.0}
CONFIDENCE_WEIGHTS = {VIEW: 1.0, CART: 3.0, PURCHASE: 5.0}


def event_weight(
    weights: Mapping[str, float] = EVENT_WEIGHTS, default: float | None = None
) -> Column:
    """Map the ``event`` column to its weight by exact match, falling back to ``default``."""
    event = F.col("event")
    weight = F.lit(default).cast("double")
    for name, value in weights.items():
        weight = F.when(event == name, float(value)).otherwise(weight)
    return weight


def funnel_counts(views_col: str, carts_col: str, purchases_col: str) -> list[Column]:
    """Return aggregates that count views, cart adds and purchases under the given column names."""
    aliases = {VIEW: views_col, CART: carts_col, PURCHASE: purchases_col}
    return [
        F.expr(f"count_if(event = '{event}') AS {alias}")
        for event, alias in aliases.items()
    ]


def rate_per_view(count_col: str, views_col: str) -> Column:
    """Return a per-view conversion rate, adding 1 to the denominator to avoid division by zero."""
    return F.expr(f"{count_col} / ({views_col} + 1)")
