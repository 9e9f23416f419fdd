"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a shuffle, which is not
the case when one side is an aggregate. These operators salt the join key explicitly instead of relying on AQE.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike
from tallyforge.functions.hashing import hash_bucket
from tallyforge.workspace import materialize

ROWS_PER_SALT = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured (not estimated) size is within the session's broadcast threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    max_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
    return (
        max_bytes > 0
        and (df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0)
        <= max_bytes
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[ColumnLike],
    how: str = "left",
) -> DataFrame:
    """Broadcast a small lookup table to avoid shuffling the facts, or fall back to ``salted_join`` for a large one."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(materialize(facts), lookup, on, spread_by, how)


def _add_salt(df: DataFrame, spread_by: Sequence[ColumnLike]) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", hash_bucket(num_salts, *spread_by))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[ColumnLike],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    The salt is derived from ``spread_by``, fact columns that vary within a join key. Only keys detected as hot are
    salted, so a lookup row is replicated at most once per ``ROWS_PER_SALT`` matching fact rows. The fact table is
    read twice. ``how`` must be ``left`` or ``inner``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A salted join is 'left' or 'inner', not {how!r}")
    hot_keys = F.broadcast(_find_skewed_keys(facts, on))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = facts.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_skewed_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and the number of salts for each.

    The result is capped at the shuffle partition count, since no further key can exceed the average partition size.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        facts.groupBy(*on)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") >= 2 * ROWS_PER_SALT)
    )
    num_salts = F.least(F.floor(F.col("_rows") / ROWS_PER_SALT), F.lit(num_partitions))
    return (
        key_counts.orderBy(F.desc("_rows"), *on)
        .limit(num_partitions)
        .select(*on, num_salts.alias("_salts"))
    )


def with_group_sums(
    facts: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    spread_by: Sequence[ColumnLike],
) -> DataFrame:
    """Add the group sum of each named measure to every row. Rows with a null key get null sums."""
    salted = _add_salt(facts, spread_by)
    partial_sums = salted.groupBy(*by, "_salt").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_sums = partial_sums.withColumns(
        {name: F.sum(name).over(Window.partitionBy(*by)) for name in measures}
    )
    return salted.join(group_sums, [*by, "_salt"], "left").drop("_salt")


def with_group_mean(
    facts: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    spread_by: Sequence[ColumnLike],
) -> DataFrame:
    """Add the group mean of ``value_col`` to every row as ``output_col``."""
    measures = {
        "_sum": F.col(value_col),
        "_count": F.col(value_col).isNotNull().cast("int"),
    }
    with_sums = with_group_sums(facts, by, measures, spread_by)
    return with_sums.withColumn(output_col, F.try_divide("_sum", "_count")).drop(
        "_sum", "_count"
    )
