"""Row-level cleaning and validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallyforge.functions.columns import all_of, holds
from tallyforge.functions.numeric import finite, is_finite
from tallyforge.functions.text import strip
from tallyforge.operators.schema import columns_of_type


def map_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of applying ``transform`` to it."""
    return (
        df.withColumns({name: transform(name) for name in columns}) if columns else df
    )


def _floating_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, DoubleType) + columns_of_type(df, FloatType)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return map_columns(df, _floating_columns(df), finite)


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace in every string column."""
    return map_columns(df, columns_of_type(df, StringType), strip)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null, NaN or infinite value.

    Each column gets its own predicate. ``dropna`` builds a single predicate over all columns, which cannot be pushed
    down to the scan and whose planning time doubles with every column that is later renamed.
    """
    float_cols = _floating_columns(df)
    return df.filter(
        all_of(
            is_finite(name) if name in float_cols else F.col(name).isNotNull()
            for name in df.columns
        )
    )


def deduplicate_keep_min_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all non-key columns, treating nulls as equal and keeping the row with the smallest key."""
    value_cols = [name for name in df.columns if name != key]
    return df.groupBy(*value_cols).agg(F.min(key).alias(key)).select(*df.columns)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    The optimiser inlines a projected expression into each filter on it, but does not inline a generator's output.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def validate(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Mark bad rows instead of failing on them.

    ``errors`` joins, in alphabetical order, the names of the rules that do not hold; ``is_valid`` if none.
    """
    failures = (F.when(~holds(rules[name]), name) for name in sorted(rules))
    return df.withColumn("errors", F.concat_ws(",", *failures)).withColumn(
        "is_valid", F.col("errors") == ""
    )
