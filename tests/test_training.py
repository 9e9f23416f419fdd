"""Tests for preprocessing steps, the training pipeline, the run log and the CLI, using synthetic data."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyforge.learning import learners
from tallyforge.learning.balancing import build_regression_set
from tallyforge.learning.preparation import Impute, Preparation, RepairOutliers, Scale
from tallyforge.learning.training import train
from tallyforge.learning.vectors import (
    Assemble,
    OrdinalEncode,
    TfIdf,
    named_importances,
)
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    await_queries,
    start_append_stream,
)
from tests.small_models import small
from tests.support import assert_same_rows


def fit_transform(step, df):
    return Preparation.fit([step], df).apply(df)


def test_outliers_are_replaced_with_original_median(table):
    df = table("x double", [(-1.0,), (10.0,), (20.0,), (4000.0,), (None,)])
    repaired_df = fit_transform(RepairOutliers(("x",), 0, 3500), df)
    assert [row.x for row in repaired_df.collect()] == [15, 10, 20, 15, None]


def test_scaling_uses_population_stddev_and_handles_constant_columns(table):
    df = table(
        "x double, flat double, gone double",
        [(value, 0.1, None) for value in (1.0, 2.0, 3.0)],
    )
    z_max = math.sqrt(1.5)
    assert_same_rows(
        fit_transform(Scale(tuple(df.columns)), df).collect(),
        [(z, 0.0, None) for z in (-z_max, 0.0, z_max)],
    )


@pytest.mark.parametrize(
    "statistic, filler", [("mean", 3.0), ("median", 2.5), ("mode", 1.0)]
)
def test_imputes_null_and_infinite_values(table, statistic, filler):
    df = table(
        "x double",
        [(value,) for value in (None, math.inf, 1.0, 1.0, 2.0, 3.0, 3.0, 8.0)],
    )
    assert [row.x for row in fit_transform(Impute(("x",), statistic), df).head(2)] == [
        filler,
        filler,
    ]


def test_encodes_unseen_and_null_categories(table):
    schema = "level string, hot string, never string, subset string"
    steps = [
        OrdinalEncode(("level",), unseen="middle"),
        Assemble(("level",), ("hot", "never"), ("subset",)),
    ]
    preparation = Preparation.fit(
        steps,
        table(schema, [(category, category, None, category) for category in "cab"]),
    )
    rows = preparation.apply(
        table(schema, [("c",) * 4, ("new",) * 4, (None,) * 4])
    ).collect()
    assert preparation.states[-1]["names"] == [
        "level",
        "subset",
        "hot_a",
        "hot_b",
        "hot_c",
    ]
    assert [list(row.features.toArray()) for row in rows] == [
        [2, 3, 0, 0, 1],
        [1, 0, 0, 0, 0],
        [1, 0, 0, 0, 0],
    ]


def test_reloaded_preparation_encodes_high_cardinality_columns_in_batch_and_streaming(
    spark, folder
):
    def make_categories(count):
        category = F.format_string("%04d", "id")
        return spark.range(count).withColumns({"job": category, "flight": category})

    steps = [
        OrdinalEncode(("job",), unseen="lower_middle"),
        Assemble(("job",), one_hot=("flight",)),
    ]
    Preparation.fit(steps, make_categories(1_500)).save(spark, f"{folder}/preparation")
    preparation = Preparation.load(spark, f"{folder}/preparation", steps)
    make_categories(1_501).write.parquet(f"{folder}/inbox")
    stream_df = preparation.apply(
        spark.readStream.schema(make_categories(0).schema).parquet(f"{folder}/inbox")
    )
    await_queries([start_append_stream(stream_df, folder, "streamed", AVAILABLE_NOW)])
    expected = np.column_stack([[*range(1_500), 749], np.eye(1_501, 1_500)])
    for df in (
        preparation.apply(make_categories(1_501)),
        spark.read.parquet(f"{folder}/streamed"),
    ):
        np.testing.assert_array_equal(
            [row.features.toArray() for row in df.orderBy("id").collect()], expected
        )


def test_high_cardinality_one_hot_names_stay_in_a_dataframe(spark):
    df = spark.range(600).selectExpr(
        "id AS x", "format_string('%03d', id) AS flight", "string(id % 2) AS cabin"
    )
    preparation = Preparation.fit([Assemble(("x",), one_hot=("flight", "cabin"))], df)
    assert preparation.states[0]["names"] == ["x", "cabin_0", "cabin_1"]
    vector = preparation.apply(df.where("x = 77")).first().features.toArray()
    rows = named_importances(spark, preparation.states[0], vector).collect()
    assert sorted(row.entry for row in rows) == list(range(603))
    assert {row.feature: row.importance for row in rows if row.importance} == {
        "x": 77,
        "cabin_1": 1,
        "flight_077": 1,
    }


def test_tfidf_uses_smoothed_idf_and_l2_normalisation(table):
    df = table("text string", [("Red red, the fox",), ("the fox",), (None,)])
    preparation = Preparation.fit(
        [TfIdf("text", size=3, stop_words=frozenset({"the"}))], df
    )
    first, _, empty = (
        row.features.toArray() for row in preparation.apply(df).collect()
    )
    raw_weights = {
        "fox": math.log(4 / 3) + 1,
        "red": 2 * (math.log(2) + 1),
        "red fox": math.log(2) + 1,
    }
    expected = {
        term: weight / math.hypot(*raw_weights.values())
        for term, weight in raw_weights.items()
    }
    assert (
        dict(zip(preparation.states[0]["names"], first)) == pytest.approx(expected)
        and not empty.any()
    )


def test_subforests_predict_as_a_single_forest(spark, monkeypatch):
    monkeypatch.setattr(learners, "LEAST_NODES_PER_GROVE", 40)
    df = fit_transform(
        Assemble(("x",)),
        spark.range(200).selectExpr("id", "id / 20 AS x", "sin(id / 20) AS label"),
    )
    forest = learners.Forest(trees=7, depth=3).fit(build_regression_set(df.drop("x")))
    trees = [tree for subforest in forest.models for tree in subforest.trees]
    assert (
        len(forest.models) == 3
        and len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 7
    )
    for row in (
        forest.with_tree_spread(forest.predict(df, "mean"), "spread")
        .where("id % 50 = 0")
        .collect()
    ):
        predictions = [tree.predict(row.features) for tree in trees]
        assert (row["mean"], row.spread) == pytest.approx(
            (np.mean(predictions), np.std(predictions))
        )


@pytest.fixture
def borrowers(spark):
    return spark.range(200).selectExpr(
        "id AS customer_id",
        "id % 2 AS employed",
        "if(id % 17 = 0, NULL, id * 100.0) AS account_balance",
        "if(id % 19 = 0, -1, 30000 + id % 7) AS annual_income",
        "int(id > 120) AS defaulted",
    )
