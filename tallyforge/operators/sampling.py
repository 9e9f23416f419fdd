"""Deterministic, exact-size samples and splits that depend only on the seed and the keys, never on row order."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED, draw, uniform
from tallyforge.operators.ordering import number_rows

TEST_FRACTION = 0.2


def split(
    df: DataFrame,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    size_col: str | None = None,
) -> DataFrame:
    """Flag a random fraction of each group as ``is_test``, rounded to the nearest row.

    Every group keeps at least one training row. ``key_cols`` must uniquely identify a row. ``size_col`` names an
    optional output column for the group's row count.
    """
    group_size_col = size_col or "_size"
    shuffled = number_rows(
        df, [draw("split", seed, *key_cols), *key_cols], by, "_drawn", group_size_col
    )
    test_count = F.least(
        F.round(F.col(group_size_col) * test_fraction), F.col(group_size_col) - 1
    )
    return shuffled.withColumn("is_test", F.col("_drawn") <= test_count).drop(
        "_drawn", "_size"
    )


def split_by_time(
    df: DataFrame, order_by: Sequence[str], test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Flag the last fraction of the rows as ``is_test``, so that a model is evaluated on later data."""
    numbered = number_rows(df, order_by, name="_place", size="_size")
    test_count = F.least(F.round(F.col("_size") * test_fraction), F.col("_size") - 1)
    return numbered.withColumn(
        "is_test", F.col("_place") > F.col("_size") - test_count
    ).drop("_place", "_size")


def sample(
    df: DataFrame, key_cols: Sequence[str], sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` distinct rows, or all if there are fewer, with a random 1-based ``position``.

    Only rows whose random value is below a threshold are shuffled. If duplicates or sampling variance leave
    too few candidates, the threshold is raised, which never changes the result.
    """
    randomized = df.withColumn("_draw", uniform("sample", seed, *key_cols))
    threshold = (1.1 * sample_size + 10 * math.sqrt(sample_size) + 10) / max(
        df.count(), 1
    )
    while True:
        candidates = randomized.filter(F.col("_draw") < threshold).distinct()
        if threshold >= 1 or candidates.count() >= sample_size:
            break
        threshold *= 4
    return (
        number_rows(candidates, ["_draw", *key_cols])
        .filter(F.col("position") <= sample_size)
        .drop("_draw")
    )
