"""Rolling windows over series that may be too long for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike
from tallyforge.functions.numeric import finite, quotient
from tallyforge.operators.ordering import running_totals

CHUNK_ROWS = 100_000


def with_bounded_window_columns(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
    stretch_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``before`` preceding and ``after`` following rows.

    ``position`` must number each series from 1 without gaps. Each series is split into chunks of ``stretch_rows``
    rows that are windowed independently. Rows near a chunk boundary are replicated to the chunks that need them.
    """
    index = F.col(position) - 1
    first_chunk = quotient(F.greatest(index - after, F.lit(0)), stretch_rows)
    last_chunk = quotient(index + before, stretch_rows)
    replicated = df.withColumn(
        "_stretch", F.explode(F.sequence(first_chunk, last_chunk))
    )
    window = Window.partitionBy(*by, "_stretch").orderBy(position)
    is_primary_chunk = F.col("_stretch") == quotient(index, stretch_rows)
    return (
        replicated.withColumns(dict(build_columns(window)))
        .filter(is_primary_chunk)
        .drop("_stretch")
    )


def with_indicators(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    span: int = 7,
    stretch_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add common time-series indicators for a series of finite values.

    * ``moving_mean`` and ``volatility`` (sample standard deviation, 0 for one row) cover the last ``span`` rows.
    * ``abs_diff`` and ``change_rate`` compare with the previous row and are 0 on the first row. The rate is null
      when the previous value is zero.
    * ``gradient`` is the central difference, one-sided at the ends.
    * ``running_total`` is the cumulative sum.
    """
    current = F.col(value_col)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - span, Window.currentRow)
        return {
            "moving_mean": F.avg(current).over(trailing_window),
            "volatility": F.coalesce(
                F.stddev_samp(current).over(trailing_window), F.lit(0.0)
            ),
            "_previous": F.lag(current).over(window),
            "_next": F.lead(current).over(window),
        }

    numbered = running_totals(
        df, order_by, {"_position": F.lit(1), "running_total": current}, by
    )
    windowed = with_bounded_window_columns(
        numbered, by, "_position", build_columns, max(span - 1, 1), 1, stretch_rows
    )
    previous = F.col("_previous")
    following = F.col("_next")
    changes = {
        "abs_diff": F.coalesce(F.abs(current - previous), F.lit(0.0)),
        "change_rate": F.when(previous.isNull(), 0.0).otherwise(
            F.try_divide(current - previous, previous)
        ),
        "gradient": F.coalesce(
            (following - previous) / 2, following - current, current - previous
        ),
    }
    return windowed.withColumns(changes).drop("_position", "_previous", "_next")


def with_running_product(
    df: DataFrame,
    factor: Column,
    output_col: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    magnitude: str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Add the cumulative product of ``factor`` within each series, treating null factors as 1.

    The product is null on rows where it overflows a double. ``magnitude`` names an optional column for the base-10
    logarithm of its absolute value, which is unaffected by overflow and null when the product is 0. ``position`` names
    an optional column for the row number within the series.
    """
    components = {
        "_log_size": F.log10(F.abs(factor.cast("double"))),
        "_zeros": (factor == 0).cast("int"),
        "_negatives": (factor < 0).cast("int"),
    }
    signed_product = (1 - 2 * (F.col("_negatives") % 2)) * F.pow(
        F.lit(10.0), "_log_size"
    )
    output_exprs = {
        output_col: F.when(F.col("_zeros") > 0, 0.0).otherwise(finite(signed_product))
    }
    if magnitude:
        output_exprs[magnitude] = F.when(F.col("_zeros") == 0, F.col("_log_size"))
    row_counter = {position: F.lit(1)} if position else {}
    return (
        running_totals(df, order_by, components | row_counter, by)
        .withColumns(output_exprs)
        .drop(*components)
    )
