"""Tests for gradient boosting: hyperparameters passed to MLlib and one-vs-rest multiclass ensembles."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tallyforge.learning.balancing import build_classification_set
from tallyforge.learning.learners import Boosted, TrainingSet
from tallyforge.learning.predictors import SingleModel, load_predictor
from tallyforge.learning.preparation import Preparation
from tallyforge.learning.vectors import Assemble


def training_set(spark, vectors, labels, classes=0):
    rows = [
        (row_id, float(label), 1.0, vector)
        for row_id, (label, vector) in enumerate(zip(labels, vectors))
    ]
    df = (
        spark.createDataFrame(rows, ["id", "label", "weight", "features"])
        .coalesce(2)
        .cache()
    )
    return TrainingSet(df, len(rows), classes, {})


def outputs(predictor, training):
    return np.array(
        [
            row.output
            for row in predictor.predict(training.rows, "output")
            .orderBy("id")
            .collect()
        ]
    )


def test_each_iteration_fits_previous_residuals(spark):
    vectors = [Vectors.dense(x, y) for x in (0.0, 1.0) for y in (0.0, 1.0)]
    training = training_set(spark, vectors, [0, 2, 8, 10])
    # The first stump leaves residuals of 1. Each later stump subtracts learning rate * gradient (twice the residual).
    residual = 0.8**2
    predictions = outputs(Boosted(trees=3, depth=1, rate=0.1).fit(training), training)
    assert predictions.tolist() == pytest.approx(
        [residual, 2 - residual, 8 + residual, 10 - residual]
    )


def test_all_iterations_run_with_row_and_feature_subsampling(spark):
    features = np.random.default_rng(1).normal(size=(200, 4))
    training = training_set(
        spark, map(Vectors.dense, features), features[:, 0] > 0, classes=2
    )
    (subsampled,) = (
        Boosted(trees=12, depth=1, row_share=0.8, feature_share=0.25)
        .fit(training)
        .models
    )
    (baseline,) = Boosted(trees=12, depth=1).fit(training).models
    assert (
        len(subsampled.treeWeights) == len(baseline.treeWeights) == 12
        and subsampled.getSubsamplingRate() == 0.8
    )
    assert (
        baseline.featureImportances.numNonzeros()
        == 1
        < subsampled.featureImportances.numNonzeros()
    )


def test_fits_multiclass_model_on_sparse_vectors(spark, folder):
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 10, 600)
    words = rng.integers(1, 300, 600)
    words[::3] = 7
    labels = np.where(words == 7, 2, np.isin(codes, [0, 9]))
    vectors = [
        Vectors.sparse(300, {0: float(code), int(word): 0.5})
        for code, word in zip(codes, words)
    ]
    training = training_set(spark, vectors, labels, classes=3)
    predictor = Boosted(trees=8, depth=4, row_share=0.8).fit(training)
    probabilities = outputs(predictor, training)
    assert [len(model.treeWeights) for model in predictor.models] == [8] * 3
    assert (probabilities.argmax(axis=1) == labels).all() and predictor.importances()[
        [0, 7]
    ].sum() > 0.99
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    predictor.save(spark, f"{folder}/model")
    np.testing.assert_array_equal(
        outputs(load_predictor(spark, f"{folder}/model"), training), probabilities
    )


@pytest.mark.parametrize("row_share, rows_read", [(1.0, 24), (0.8, 24_000)])
def test_categorical_rows_are_deduplicated_unless_subsampling(
    spark, monkeypatch, row_share, rows_read
):
    label_expr = "double(pmod(hash(id), 23) < 2 + 5 * (id % 3) + 2 * (id % 4)) AS label"
    df = spark.range(24_000).selectExpr(
        "id", "string(id % 3) AS shape", "string(id % 4) AS colour", label_expr
    )
    encoded_df = (
        Preparation.fit([Assemble(unordered=("shape", "colour"))], df)
        .apply(df)
        .drop("shape", "colour")
    )
    class_counts = dict(
        df.selectExpr("int(label) AS label").groupBy("label").count().collect()
    )
    training = build_classification_set(
        encoded_df, class_counts, balance=True, unordered={0: 4, 1: 5}
    )
    learner = Boosted(trees=3, depth=2, row_share=row_share)
    row_counts = []
    original_fit = TrainingSet.fit
    baseline = SingleModel((training.fit(learner.estimator(training)),))

    def counting_fit(self, estimator):
        row_counts.append(self.rows.count())
        return original_fit(self, estimator)

    monkeypatch.setattr(TrainingSet, "fit", counting_fit)
    np.testing.assert_allclose(
        outputs(learner.fit(training), training),
        outputs(baseline, training),
        atol=1e-10,
        rtol=0,
    )
    assert row_counts == [rows_read]
