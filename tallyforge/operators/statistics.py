"""Descriptive statistics: column profiles, distributions, correlations and linear regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column
from tallyforge.functions.numeric import finite, is_finite
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.quantiles import (
    QUARTILES,
    count_values,
    unpivot_columns,
    quantiles_from_counts,
)
from tallyforge.sources.tables import create_small_dataframe
from tallyforge.workspace import materialize

IQR_MULTIPLIER = 1.5
# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
# A correlation matrix with an eigenvalue below this threshold is treated as singular.
COLLINEARITY_LIMIT = 1e-11


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each of the given columns."""
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("frequency")
    )


def mean_by(
    df: DataFrame, group_col: ColumnLike, value_col: ColumnLike, output_col: str
) -> DataFrame:
    """Return the row count (``rows``) and mean value per non-null group. For a 0/1 flag, the mean is its rate."""
    means_df = df.groupBy(group_col).agg(
        F.count("*").alias("rows"), F.avg(value_col).alias(output_col)
    )
    return means_df.filter(F.col(means_df.columns[0]).isNotNull())


def top_groups(
    df: DataFrame, group_col: str, value_col: ColumnLike, output_col: str, n: int
) -> DataFrame:
    """Return the ``n`` groups with the highest mean, breaking ties by ascending group key."""
    return (
        mean_by(df, group_col, value_col, output_col)
        .orderBy(F.desc(output_col), group_col)
        .limit(n)
    )


def column_examples(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each column's name, data type and example values, cast to strings."""
    sample_rows = df.select(*(F.col(name).cast("string") for name in df.columns)).head(
        num_rows
    )
    column_info = [
        (name, dtype, [row[name] for row in sample_rows]) for name, dtype in df.dtypes
    ]
    return create_small_dataframe(
        df.sparkSession,
        column_info,
        "column_name string, type string, examples array<string>",
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with data quality counts and the moments, range and exact quartiles of finite values."""
    unpivoted_df = unpivot_columns(df, columns)
    counts_df = materialize(
        unpivoted_df.groupBy("column_name", "value").agg(
            F.count("*").alias("frequency")
        )
    )
    value = F.col("value")
    finite_value = finite("value")
    quality_checks = {
        "null_count": value.isNull(),
        "nan_count": F.isnan(value),
        "infinite_count": F.abs(value) == math.inf,
        "finite_count": is_finite(value),
        "negative_count": finite_value < 0,
    }
    summary_df = unpivoted_df.groupBy("column_name").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
        F.sum(finite_value).alias("total"),
        F.avg(finite_value).alias("mean"),
        F.stddev_samp(finite_value).alias("std_sample"),
        F.stddev_pop(finite_value).alias("std_population"),
        F.min(finite_value).alias("minimum"),
        F.max(finite_value).alias("maximum"),
    )
    finite_counts_df = counts_df.filter(is_finite(value))
    distinct_counts_df = finite_counts_df.groupBy("column_name").agg(
        F.count("*").alias("distinct_count")
    )
    quartiles_df = _expand_quartiles(
        quantiles_from_counts(finite_counts_df, QUARTILES, ["column_name"])
    )
    profile_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    for stats_df in (summary_df, distinct_counts_df, quartiles_df):
        profile_df = profile_df.join(F.broadcast(stats_df), "column_name", "left")
    count_cols = [*quality_checks, "distinct_count"]
    moment_cols = ["total", "mean", "std_sample", "std_population"]
    quantile_cols = ["minimum", "q1", "median", "q3", "maximum"]
    return profile_df.fillna(0, count_cols).select(
        "column_name", *count_cols, *moment_cols, *quantile_cols
    )


def count_duplicate_rows(df: DataFrame) -> int:
    """Return the total row count minus the distinct row count."""
    duplicate_counts_df = df.groupBy(*df.columns).agg(
        (F.count("*") - 1).alias("_copies")
    )
    return duplicate_counts_df.agg(F.sum("_copies")).first()[0] or 0


def iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the outlier bounds, 1.5 times the interquartile range below Q1 and above Q3."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def box_stats(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute box plot statistics per non-null group: size, exact quartiles, whiskers and IQR outlier count."""
    counts_df = materialize(
        count_values(df.filter(F.col(group_col).isNotNull()), value_col, [group_col])
    )
    quartiles_df = _expand_quartiles(
        quantiles_from_counts(counts_df, QUARTILES, [group_col])
    )
    # Round so that floating-point error does not turn a value exactly on a bound into an outlier.
    lower_bound, upper_bound = (
        F.round(bound, 6) for bound in iqr_bounds(F.col("q1"), F.col("q3"))
    )
    in_bounds = F.col("value").between(lower_bound, upper_bound)
    return (
        lookup_join(
            counts_df, quartiles_df, [group_col], spread_by=["value"], how="inner"
        )
        .groupBy(group_col, "q1", "median", "q3")
        .agg(
            F.sum("frequency").alias("size"),
            F.min(F.when(in_bounds, F.col("value"))).alias("low_whisker"),
            F.max(F.when(in_bounds, F.col("value"))).alias("high_whisker"),
            F.sum(F.when(in_bounds, 0).otherwise(F.col("frequency"))).alias("outliers"),
        )
        .select(
            group_col,
            "size",
            "q1",
            "median",
            "q3",
            "low_whisker",
            "high_whisker",
            "outliers",
        )
    )


def _expand_quartiles(quantiles_df: DataFrame) -> DataFrame:
    quartile_cols = {
        name: F.col("quantiles")[i] for i, name in enumerate(("q1", "median", "q3"))
    }
    return quantiles_df.withColumns(quartile_cols).drop("quantiles")


def distribution(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Compute a histogram of finite values, with the Gaussian kernel density (Scott's rule) at each bin midpoint.

    Each bin includes its lower edge, and the last bin also includes the maximum. The result is empty if there are
    fewer than two distinct values.
    """
    values_df = materialize(
        df.filter(is_finite(value_col)).select(
            F.col(value_col).cast("double").alias("x")
        )
    )
    x = F.col("x")
    row_count, low, high, stddev = values_df.agg(
        F.count(x), F.min(x), F.max(x), F.stddev_samp(x)
    ).first()
    if not row_count or low == high:
        return create_small_dataframe(
            df.sparkSession,
            [],
            "bin int, midpoint double, frequency long, density double",
        )
    bandwidth = stddev * row_count**-0.2
    bin_index = F.least(F.floor((x - low) * bins / (high - low)), F.lit(bins - 1))
    midpoint = low + (F.col("bin") + 0.5) * (high - low) / bins
    offset = F.abs(x - midpoint) / bandwidth
    kernel = F.when(offset < KERNEL_CUTOFF, F.exp(-0.5 * offset * offset)).otherwise(
        0.0
    )
    return (
        values_df.select(
            x,
            bin_index.alias("holder"),
            F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        )
        .groupBy("bin")
        .agg(
            midpoint.alias("midpoint"),
            F.count_if(F.col("holder") == F.col("bin")).alias("frequency"),
            (F.sum(kernel) / (row_count * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
        )
    )


def pairwise_relations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics for each ordered pair of columns in one pass, using rows where both values are finite.

    The result has ``feature``, ``target``, ``pairs``, Pearson's ``correlation``, the sample ``covariance``,
    the ``slope`` and ``intercept`` from regressing the target on the feature, and their ``dot_product``.
    """
    measures_df = df.select(
        F.array(*(finite(F.col(f"`{name}`")).cast("double") for name in columns)).alias(
            "measures"
        )
    )
    index_pairs_sql = ", ".join(
        f"struct({i} AS i, {j} AS j)" for i, j in combinations(range(len(columns)), 2)
    )
    x = F.col("measures")[F.col("i")]
    y = F.col("measures")[F.col("j")]
    both_not_null = x.isNotNull() & y.isNotNull()
    moments_df = (
        measures_df.selectExpr("measures", f"inline(array({index_pairs_sql}))")
        .select(
            "i",
            "j",
            F.when(both_not_null, x).alias("x"),
            F.when(both_not_null, y).alias("y"),
        )
        .groupBy("i", "j")
        .agg(
            F.count("x").alias("pairs"),
            F.covar_samp("x", "y").alias("covariance"),
            F.sum(F.col("x") * F.col("y")).alias("dot_product"),
            _column_moments(columns, "i", "x").alias("left"),
            _column_moments(columns, "j", "y").alias("right"),
        )
    )
    ordered_pairs = F.array(
        F.struct(F.col("left").alias("feature"), F.col("right").alias("target")),
        F.struct(F.col("right").alias("feature"), F.col("left").alias("target")),
    )
    slope = F.try_divide("covariance", "feature.variance")
    return moments_df.select(
        "pairs", "covariance", "dot_product", F.inline(ordered_pairs)
    ).select(
        F.col("feature.name").alias("feature"),
        F.col("target.name").alias("target"),
        "pairs",
        F.try_divide(
            "covariance", F.sqrt("feature.variance") * F.sqrt("target.variance")
        ).alias("correlation"),
        "covariance",
        slope.alias("slope"),
        (F.col("target.mean") - slope * F.col("feature.mean")).alias("intercept"),
        "dot_product",
    )


def _column_moments(columns: Sequence[str], index_col: str, value_col: str) -> Column:
    name = F.lit(list(columns))[F.col(index_col)]
    return F.struct(
        name.alias("name"),
        F.avg(value_col).alias("mean"),
        F.var_samp(value_col).alias("variance"),
    )


def least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> dict[str, float] | None:
    """Fit ordinary least squares and return the ``intercept`` and coefficients, or ``None`` if they are not unique.

    Solves the normal equations from means and covariances computed in one pass. Rows must have no missing values.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, means, moments = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in index_pairs)),
    ).first()
    if row_count <= len(features):
        return None
    covariance = np.empty((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment
    scale = np.sqrt(covariance.diagonal()[:-1])
    if not scale.all():
        return None
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_LIMIT:
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    return {
        "intercept": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(features, slopes.tolist())),
    }


def linear_prediction(
    coefficients: dict[str, float] | None, features: Sequence[str]
) -> Column:
    """Return the prediction of a ``least_squares`` model, or null if ``coefficients`` is ``None``."""
    if coefficients is None:
        return F.lit(None).cast("double")
    return sum(
        (coefficients[name] * as_column(name) for name in features),
        F.lit(coefficients["intercept"]),
    )
