"""Predict a target price series from four correlated series."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.bands import trend
from tallyforge.functions.dates import hour_start
from tallyforge.functions.numeric import is_finite
from tallyforge.learning.learners import Forest, Linear, Tree
from tallyforge.learning.preparation import Derive, Impute
from tallyforge.learning.recipe import Model, Recipe, regression_examples
from tallyforge.learning.tasks import Regression
from tallyforge.learning.training import run_recipe
from tallyforge.learning.vectors import Assemble
from tallyforge.operators.ordering import running_totals
from tallyforge.operators.schema import build_ddl
from tallyforge.operators.series import with_indicators
from tallyforge.sources.csv_files import CsvLayout
from tallyforge.sources.tables import read_table

PEER_COLUMNS = ("click", "view", "signup", "error")
CLOSING_COLUMN = "error"
TARGET_COLUMN = "purchase"
TREND_MARGIN = 0.01


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price series per event type from its cumulative value, with one row per hour that has events."""
    events = (
        read_table(spark, data_dir, "events")
        .filter(F.col("ts").isNotNull() & is_finite("value"))
        .distinct()
    )
    event_types = [*PEER_COLUMNS, TARGET_COLUMN]
    hourly_deltas = events.groupBy(hour_start("ts").alias("hour_start")).agg(
        *(
            F.sum(F.when(F.col("event_type") == name, F.col("value"))).alias(
                f"{name}_move"
            )
            for name in event_types
        )
    )
    totals = running_totals(
        hourly_deltas,
        ["hour_start"],
        {name: F.col(f"{name}_move") for name in event_types},
    )
    return totals.select("hour_start", *event_types)


def _price_outlook(model: Model) -> dict[str, Column]:
    trend_label = trend(
        "predicted", "closing", TREND_MARGIN, "Bullish", "Bearish", "Neutral"
    )
    return {
        **model.estimate_range(least_margin=1, rmse_share=0.75),
        "trend": trend_label,
    }


def _target_indicators(scored: DataFrame, model: Model) -> Mapping[str, DataFrame]:
    indicators = with_indicators(
        scored.select("hour_start", TARGET_COLUMN), TARGET_COLUMN, ["hour_start"]
    )
    return {
        "indicators": indicators.select(
            "hour_start", TARGET_COLUMN, "moving_mean", "change_rate", "volatility"
        )
    }


STOCK_PRICE = Recipe(
    name="stock_price",
    source=hourly_prices,
    key="hour_start timestamp_ntz",
    inputs=build_ddl(double=PEER_COLUMNS),
    outcome=f"{TARGET_COLUMN} double",
    examples=regression_examples(TARGET_COLUMN),
    steps=(
        Derive(lambda: {"closing": F.col(CLOSING_COLUMN)}),
        Impute(PEER_COLUMNS),
        Assemble(PEER_COLUMNS),
    ),
    task=Regression(low=0.0),
    candidates=(Linear(), Tree(depth=8), Forest(trees=220, depth=10, leaf_rows=2)),
    carry=("closing",),
    interpret=_price_outlook,
    reports=_target_indicators,
    csv=CsvLayout(unnamed_first="hour_start"),
    result=(
        "hour_start",
        "actual",
        "closing",
        "is_test",
        "model",
        "predicted",
        "low",
        "high",
        "trend",
    ),
)


@job
def stock_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the hourly target price using the best of three models, adding a prediction range and trend label."""
    return run_recipe(STOCK_PRICE, spark, data_dir, output_dir)


STOCK_PRICE_BACKTEST = replace(
    STOCK_PRICE, name="stock_price_backtest", time_order=("hour_start",)
)


@job
def stock_price_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest ``stock_price_model`` on the latest 20% of hours, avoiding the look-ahead bias of a random split."""
    return run_recipe(STOCK_PRICE_BACKTEST, spark, data_dir, output_dir)
