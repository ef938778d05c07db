"""Item category parsing from free text, and placeholders for missing categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CATEGORY = -1

_MAX_DIGITS = 15
_PLAIN_INTEGER_PATTERN = rf"\A[0-9]{{1,{_MAX_DIGITS}}}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_category(text_col: str) -> Column:
    """Parse a decimal below 10^15, truncating toward zero; otherwise return :data:`NO_CATEGORY`.

    Truncation is done on the digit string because a double would round ``2.99999999999999999`` to
    3. Nearly all values are plain integers, which take a fast path.
    """
    trimmed = f"trim({text_col})"
    mantissa = f"regexp_extract({trimmed}, '[0-9.]+', 0)"
    digits = f"trim(LEADING '0' FROM replace({mantissa}, '.'))"
    scale = f"length(split_part({mantissa}, '.', 2))"
    exponent = f"coalesce(try_cast(split_part(lower({trimmed}), 'e', 2) AS DOUBLE), 0)"
    num_int_digits = f"length({digits}) - {scale} + {exponent}"
    return F.expr(
        f"""CASE WHEN {text_col} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN bigint({text_col})
                 WHEN ({trimmed} RLIKE r'{_DECIMAL_PATTERN}') IS NOT TRUE THEN {NO_CATEGORY}
                 WHEN {digits} = '' OR {num_int_digits} <= 0 THEN 0
                 WHEN {num_int_digits} > {_MAX_DIGITS} THEN {NO_CATEGORY}
                 ELSE bigint(rpad({digits}, int({num_int_digits}), '0'))
                      * if({trimmed} LIKE '-%', -1, 1)
            END"""
    )


def placeholder_category(item_id: Column) -> Column:
    """Return one of seven display-only categories for an item whose category is unknown."""
    return (F.pmod(item_id, F.lit(7)) + 1) * 150 + 100
