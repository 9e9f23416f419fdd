"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module instead counts the
values, ranks them by cumulative frequency, and interpolates between the two values around each target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numeric import is_finite
from tallyforge.operators.ordering import running_totals

QUARTILES = (0.25, 0.5, 0.75)


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value`` rows."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    return numeric_df.unpivot([], list(columns), "column_name", "value")


def count_values(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``frequency`` of each finite ``value`` in each group."""
    return (
        df.filter(is_finite(value_col))
        .groupBy(*by, F.col(value_col).cast("double").alias("value"))
        .agg(F.count("*").alias("frequency"))
    )


def quantiles_from_counts(
    counts: DataFrame, fractions: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's linearly interpolated ``quantiles`` array from the output of ``count_values``."""
    ranked = running_totals(
        counts, ["value"], {"through": F.col("frequency")}, by, {"size": "through"}
    )
    first_rank = F.col("through") - F.col("frequency")
    last_rank = F.col("through") - 1
    quantile_exprs = []
    for fraction in fractions:
        target_rank = (F.col("size") - 1) * float(fraction)
        lower = F.max(
            F.when(F.floor(target_rank).between(first_rank, last_rank), F.col("value"))
        )
        upper = F.max(
            F.when(F.ceil(target_rank).between(first_rank, last_rank), F.col("value"))
        )
        quantile_exprs.append(
            lower + F.max(target_rank - F.floor(target_rank)) * (upper - lower)
        )
    return ranked.groupBy(*by).agg(F.array(*quantile_exprs).alias("quantiles"))


def exact_quantiles(
    df: DataFrame, value_col: str, fractions: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the linearly interpolated ``quantiles`` array of each group's finite values."""
    return quantiles_from_counts(count_values(df, value_col, by), fractions, by)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of several columns in one scan. All are ``None`` for a column with no finite values."""
    quantiles = dict(
        exact_quantiles(
            unpivot_columns(df, columns), "value", fractions, ["column_name"]
        ).collect()
    )
    return {name: quantiles.get(name, [None] * len(fractions)) for name in columns}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column."""
    return {
        name: quantiles[0]
        for name, quantiles in column_quantiles(df, columns, [0.5]).items()
    }


def approx_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles in one pass using a mergeable sketch.

    Returns one row per group and ``percentile``, with the group's ``size``. Each estimate is a value from the group
    whose rank is off by at most about ``rank_error`` times the group size.
    """
    sketch = F.percentile_approx(
        value_col, [percent / 100 for percent in percentiles], round(1 / rank_error)
    )
    groups = (
        df.filter(is_finite(value_col))
        .groupBy(*by)
        .agg(F.count("*").alias("size"), sketch.alias(value_col))
    )
    zipped = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), F.col(value_col)
    )
    return groups.select(*by, "size", F.inline(zipped))
