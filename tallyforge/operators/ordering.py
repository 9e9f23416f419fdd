"""Row numbering, running totals and top-N selection that scale to groups of any size.

A plain window sends each group, or the whole table, to a single task. These operators range-partition the rows by
the sort key instead, sum each partition independently, and then add the totals of the preceding partitions as offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.columns import ColumnLike, all_of
from tallyforge.sources.tables import create_small_dataframe
from tallyforge.workspace import materialize

# The largest per-group limit that Spark applies before the shuffle by default.
MAX_TOP_ROWS = 1_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the cumulative sum of each named measure within its group, including the current row.

    ``order_by`` should produce no ties. Null values count as 0. ``totals`` maps additional output column
    names to the measure whose group total they should hold.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sum_exprs = {
        name: F.sum(F.coalesce(measure, F.lit(0))) for name, measure in measures.items()
    }
    range_sums = partitioned.groupBy("_range", *by).agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    # At most two groups per partition cross a partition boundary, so the partition count bounds this table's size.
    offsets = (
        _range_offsets_by_group(range_sums, by, list(sum_exprs))
        if by
        else _global_range_offsets(range_sums, list(sum_exprs))
    )

    window = Window.partitionBy("_range", *by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {name: expr.over(running_window) for name, expr in sum_exprs.items()}
    offset_cols = {name: f"_before_{name}" for name in sum_exprs}
    for name, measure in (totals or {}).items():
        local_sums[name] = sum_exprs[measure].over(full_window)
        offset_cols[name] = f"_elsewhere_{measure}"

    join_keys = ["_range", *by]
    offsets = offsets.withColumnsRenamed({key: f"_carried_{key}" for key in join_keys})
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in join_keys
    )
    return (
        partitioned.withColumns(local_sums)
        .join(F.broadcast(offsets), join_condition, "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(offset_col, F.lit(0))
                for name, offset_col in offset_cols.items()
            }
        )
        .drop("_range", *offsets.columns)
    )


def _range_offsets_by_group(
    range_sums: DataFrame, by: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        range_sums.select(
            "_range",
            *by,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measure_cols
            ),
            *(
                (F.sum(name).over(full_window) - F.col(name)).alias(
                    f"_elsewhere_{name}"
                )
                for name in measure_cols
            ),
            F.count("*").over(full_window).alias("_ranges"),
        )
        .filter(F.col("_ranges") > 1)
        .drop("_ranges")
    )


def _global_range_offsets(
    range_sums: DataFrame, measure_cols: Sequence[str]
) -> DataFrame:
    range_rows = sorted(range_sums.collect())
    schema = StructType().add("_range", "integer")
    columns = [[row["_range"] for row in range_rows]]
    for name in measure_cols:
        subtotals = [row[name] for row in range_rows]
        *offsets, total = accumulate(subtotals, initial=0)
        columns += [offsets, [total - subtotal for subtotal in subtotals]]
        data_type = range_sums.schema[name].dataType
        schema = schema.add(f"_before_{name}", data_type).add(
            f"_elsewhere_{name}", data_type
        )
    return create_small_dataframe(range_sums.sparkSession, zip(*columns), schema)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``size`` optionally names a column for the group's row count."""
    if by:
        return running_totals(
            df, order_by, {name: F.lit(1)}, by, {size: name} if size else None
        )
    # Global numbering needs no window: Spark's row ids are consecutive within each sorted partition.
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    range_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    *starts, total = accumulate((count for _, _, count in range_stats), initial=0)
    offsets = [
        (range_id, start + 1 - first_id)
        for (range_id, first_id, _), start in zip(range_stats, starts)
    ]
    with_offsets = partitioned.join(
        F.broadcast(
            create_small_dataframe(df.sparkSession, offsets, "_range int, _shift long")
        ),
        "_range",
    )
    output_cols = {
        name: F.col("_id") + F.col("_shift"),
        **({size: F.lit(total).cast("long")} if size else {}),
    }
    return with_offsets.withColumns(output_cols).drop("_range", "_id", "_shift")


def top_rows(
    df: DataFrame,
    by: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies this window group limit in each task before the shuffle, so even a huge group shuffles few rows.
    """
    if limit > MAX_TOP_ROWS:
        raise ValueError(
            f"For more than {MAX_TOP_ROWS} rows per group, filter the result of number_rows"
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def first_rows(
    df: DataFrame, by: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(df, by, order_by, 1, "_place").drop("_place")
