"""Tests for ranks, running totals, quantiles and rolling windows over groups that span many partitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.operators.ordering import number_rows, running_totals, top_rows
from tallyforge.operators.quantiles import (
    column_quantiles,
    approx_percentiles,
    exact_quantiles,
)
from tallyforge.operators.series import with_indicators, with_running_product

SCHEMA = "id long, series string, x double"


@pytest.fixture(scope="module")
def frame():
    """Build a pandas DataFrame with a hot series key, a null key, a single-row series and duplicate values."""
    rng = np.random.default_rng(1)
    names = rng.choice(np.array(["hot", "cold", None]), 400, p=[0.7, 0.1, 0.2])
    return pd.DataFrame(
        {
            "id": range(401),
            "series": [*names, "lone"],
            "x": rng.integers(-3, 12, 401) / 2,
        }
    )


@pytest.fixture
def rows(table, frame):
    return table(SCHEMA, frame.itertuples(index=False))


def to_sorted_pandas(df):
    return df.toPandas().sort_values("id").reset_index(drop=True)


def test_rows_are_numbered_across_partitions(rows, frame):
    numbered = to_sorted_pandas(number_rows(rows, [F.desc("x"), "id"], size="size"))
    assert (
        numbered.position.tolist()
        == frame.x.rank(method="first", ascending=False).tolist()
    )
    assert set(numbered["size"]) == {len(frame)}


@pytest.mark.parametrize("by", [[], ["series"]])
def test_running_totals_accumulate_across_partitions(rows, frame, by):
    result = to_sorted_pandas(
        running_totals(
            rows, ["id"], {"so_far": F.col("x")}, by, totals={"whole": "so_far"}
        )
    )
    groups = frame.groupby(by or np.zeros(len(frame)), dropna=False).x
    assert result.so_far.tolist() == groups.cumsum().tolist()
    assert result.whole.tolist() == groups.transform("sum").tolist()


@pytest.mark.parametrize("by", [[], ["series"]])
def test_empty_input_returns_no_rows(table, by):
    assert number_rows(table(SCHEMA, []), ["id"], by, size="size").collect() == []
    assert (
        running_totals(table(SCHEMA, []), ["id"], {"so_far": F.col("x")}, by).collect()
        == []
    )


def test_top_rows_applies_partial_limit_before_shuffle(rows, capsys):
    top_rows(rows, ["series"], [F.desc("x"), "id"], 3).explain()
    assert "Partial" in next(
        line
        for line in reversed(capsys.readouterr().out.splitlines())
        if "GroupLimit" in line
    )


def test_quantile_interpolation_matches_numpy(rows, frame):
    probabilities = [0, 0.2, 0.5, 0.777, 1]
    for series, actual in exact_quantiles(
        rows, "x", probabilities, ["series"]
    ).collect():
        values = frame.x[
            frame.series.isna() if series is None else frame.series == series
        ]
        assert actual == pytest.approx(np.quantile(values, probabilities))


def test_quantiles_ignore_null_and_non_finite_values(table):
    df = table(
        "a double, b double",
        [(1.0, None), (math.nan, math.inf), (2.0, math.nan), (-math.inf, None)],
    )
    assert column_quantiles(df, ["a", "b"], [0.5]) == {"a": [1.5], "b": [None]}


def test_approx_percentiles_have_bounded_rank_error(wide_spark):
    df = wide_spark.range(1, 200_001, numPartitions=7).select(
        F.lit("all").alias("g"), F.col("id").cast("double")
    )
    for _, row_count, percentile, value in approx_percentiles(
        df, "id", [20, 50, 80], ["g"]
    ).collect():
        assert abs(value - row_count * percentile / 100) <= 0.001 * row_count


@pytest.mark.parametrize("stretch_rows", [4, 50])
def test_indicators_are_independent_of_chunk_size(rows, frame, stretch_rows):
    result = to_sorted_pandas(
        with_indicators(rows, "x", ["id"], ["series"], stretch_rows=stretch_rows)
    )
    for _, x in frame.groupby("series", dropna=False).x:
        actual = result.loc[x.index]
        np.testing.assert_allclose(
            actual.moving_mean, x.rolling(7, min_periods=1).mean()
        )
        np.testing.assert_allclose(
            actual.volatility, x.rolling(7, min_periods=1).std().fillna(0), atol=1e-9
        )
        np.testing.assert_allclose(actual.abs_diff, x.diff().abs().fillna(0))
        np.testing.assert_allclose(
            actual.gradient, np.gradient(x) if len(x) > 1 else [np.nan]
        )
        np.testing.assert_allclose(
            actual.change_rate[1:], (x.diff() / x.shift().replace(0, np.nan))[1:]
        )


def test_running_product_handles_negatives_nulls_and_zeros(table):
    factors = [2.0, -0.5, None, -3.0, 0.0, 4.0]
    result_df = with_running_product(
        table("id long, x double", enumerate(factors)), F.col("x"), "product", ["id"]
    )
    assert to_sorted_pandas(result_df)["product"].tolist() == pytest.approx(
        [2, -1, -1, 3, 0, 0]
    )
