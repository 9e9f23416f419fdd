"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame


def get_data_dir(scale: str) -> str:
    """Return the input data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to about nine significant digits."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [
                f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL query."""
    columns, rows = run_sql(query, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def auc(actual: pd.Series, score: pd.Series) -> float:
    """Compute the area under the ROC curve from score ranks."""
    positives = (actual == 1).sum()
    negatives = (actual != 1).sum()
    return (score.rank()[actual == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute R-squared, the fraction of variance explained by the predictions."""
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def run_concurrently(
    actions: Mapping[Hashable, Callable], max_workers: int = 4
) -> Iterator[dict[Hashable, Future]]:
    """Run slow actions in a thread pool and yield their futures from a fixture, so each test waits for its own."""
    with ThreadPoolExecutor(max_workers) as pool:
        yield {name: pool.submit(action) for name, action in actions.items()}
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(
    request: pytest.FixtureRequest, param_name: str = "name"
) -> list:
    """Return a parameter's distinct values across the selected tests that use the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return list(dict.fromkeys(item.callspec.params[param_name] for item in test_items))
