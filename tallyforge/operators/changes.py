"""Apply keyed changes (CDC) to a table, and compare table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column, first_match, holds

PUT, PATCH, REMOVE = "put", "patch", "remove"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, using partial aggregation to combine rows before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the source rows, replacing whole target rows with the same key. Source keys must be unique."""
    unmatched_df = target.join(source.select(*keys), list(keys), "left_anti")
    return unmatched_df.unionByName(source.select(*target.columns))


def update_from_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update target rows with the non-null values of the source row with the same key. No rows are inserted."""
    update_cols = [
        name for name in source.columns if name in target.columns and name not in keys
    ]
    joined = target.join(
        source.select(*keys, F.struct(*update_cols).alias("_source")),
        list(keys),
        "left",
    )
    return joined.withColumns(
        {name: F.coalesce(f"_source.{name}", name) for name in update_cols}
    ).drop("_source")


def merge(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    action_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Merge a batch of changes into the target, with the same result as applying them sequentially.

    ``action_col`` holds ``put`` (upsert the row), ``patch`` (update an existing row with the non-null values)
    or ``remove``. Only a key's latest put or remove and the latest patch of each column can affect the
    result, so one aggregation reduces any number of changes to a single row per key.
    """
    value_cols = [name for name in target.columns if name not in keys]
    sort_key = F.struct(*order_by)
    action = F.col(action_col)

    def get_latest(condition: Column, *fields: ColumnLike) -> Column:
        return F.max_by(
            F.struct(sort_key.alias("moment"), *fields), F.when(condition, sort_key)
        )

    latest_reset = get_latest(
        action.isin(PUT, REMOVE),
        F.when(action == PUT, F.struct(*value_cols)).alias("row"),
    )
    latest_patches = (
        get_latest(
            (action == PATCH) & F.col(name).isNotNull(), F.col(name).alias("value")
        ).alias(f"_patch_{name}")
        for name in value_cols
    )
    net_changes = changes.groupBy(*keys).agg(
        latest_reset.alias("_reset"), *latest_patches
    )
    existing = target.select(*keys, F.struct(*value_cols).alias("_stored"))

    never_reset = F.col("_reset").isNull()
    base_row = F.when(never_reset, F.col("_stored")).otherwise(F.col("_reset.row"))

    def apply_patch(name: str) -> Column:
        patch = F.col(f"_patch_{name}")
        patch_applies = never_reset | (patch["moment"] > F.col("_reset.moment"))
        return F.coalesce(F.when(patch_applies, patch["value"]), base_row[name]).alias(
            name
        )

    return (
        existing.join(net_changes, list(keys), "full")
        .filter(base_row.isNotNull())
        .select(*keys, *map(apply_patch, value_cols))
    )


def presence(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct union of two tables, with ``presence`` set to ``both``, ``only_before`` or ``only_after``.

    Filter the result to get their intersection, either difference or the symmetric difference with a single shuffle.
    """
    tagged_df = before.withColumn("_later", F.lit(False)).unionByName(
        after.withColumn("_later", F.lit(True))
    )
    status = first_match(
        [(F.bool_and("_later"), "only_after"), (F.bool_or("_later"), "both")],
        "only_before",
    )
    return tagged_df.groupBy(*before.columns).agg(status.alias("presence"))


def is_close(
    value: ColumnLike, expected: ColumnLike, absolute: float, relative: float
) -> Column:
    """Return whether two numbers are both null or differ by at most ``absolute + relative * |expected|``."""
    value = as_column(value).cast("double")
    expected = as_column(expected).cast("double")
    return value.eqNullSafe(expected) | holds(
        F.abs(value - expected) <= absolute + relative * F.abs(expected)
    )
