"""Helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(value: ColumnLike, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive expression only once even if ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Sequence[Any], element_type: str = "string") -> Column:
    """Build a single array constant. ``F.lit`` would create an expression node for every element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def recode(
    value: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match. Unmatched values fall back to ``default``, which may be a column."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, as_column(value)), F.lit(default))


def first_match(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching ``(condition, result)`` branch."""
    if not branches:
        return F.lit(default)
    case_expr = F.when(*branches[0])
    for condition, result in branches[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)
