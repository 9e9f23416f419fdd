"""Numeric expressions for inputs that may be strings, NaN or infinite. Invalid values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column
from tallyforge.functions.text import extract_full_match

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_finite(value: ColumnLike) -> Column:
    """Check whether the value is finite, using a range predicate that can be pushed down to Parquet scans.

    Spark orders NaN above infinity, so NaN fails the check.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def parse_number(text: ColumnLike) -> Column:
    """Parse trimmed text as a finite double. Return null if it is blank or contains separators or units."""
    return finite(
        extract_full_match(as_column(text).cast("string"), DECIMAL_PATTERN).try_cast(
            "double"
        )
    )


def clip(
    value: ColumnLike, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = value = as_column(value)
    if low is not None:
        clipped = F.greatest(clipped, F.lit(low))
    if high is not None:
        clipped = F.least(clipped, F.lit(high))
    return F.when(value.isNotNull(), clipped)


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def quotient(numerator: ColumnLike, denominator: ColumnLike | int) -> Column:
    """Perform integer division, truncating toward zero. Exact for all 64-bit integers."""
    divisor = (
        F.lit(denominator) if isinstance(denominator, int) else as_column(denominator)
    )
    return F.call_function("div", as_column(numerator), divisor)


def round_to_cents(amount: ColumnLike) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)
