"""Tests for the memory footprint and partition sizing of the tree learners."""

import time

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import functions as F

from tallyforge.learning import learners
from tallyforge.learning.learners import Boosted, Forest, TrainingSet, Tree
from tallyforge.learning.predictors import Groves
from tests.support import physical_plan


def make_labelled_rows(spark, num_rows, num_features, partitions):
    features = array_to_vector(F.array_repeat(F.col("id").cast("double"), num_features))
    df = spark.range(num_rows, numPartitions=partitions).selectExpr(
        "id", "double(id) AS label", "1D AS weight"
    )
    return df.withColumn("features", features).withMetadata(
        "features", {"ml_attr": {"num_attrs": num_features}}
    )


def test_subforests_train_sequentially_when_one_saturates_the_cores(spark, monkeypatch):
    def train_forest(partitions):
        active_fits, active_counts = [], []

        def fake_fit(training_set, subforest):
            active_fits.append(subforest)
            active_counts.append(len(active_fits))
            time.sleep(0.3)
            active_fits.remove(subforest)
            return subforest.getSeed(), subforest.getNumTrees()

        monkeypatch.setattr(TrainingSet, "fit", fake_fit)
        training_set = TrainingSet(
            make_labelled_rows(spark, 1_000, 2, partitions), 1_000, 0, {}
        )
        return Forest(trees=220, depth=10).fit(training_set).models, max(active_counts)

    (parallel_models, parallel_peak), (sequential_models, sequential_peak) = (
        train_forest(2),
        train_forest(100),
    )
    assert (
        parallel_models == sequential_models
        and sum(num_trees for _, num_trees in sequential_models) == 220
    )
    assert sequential_peak == 1 < parallel_peak


@pytest.mark.parametrize(
    "learner", [Tree(depth=2), Forest(trees=2, depth=2), Boosted(trees=2, depth=2)]
)
def test_entries_per_task_stay_bounded_as_row_count_grows(spark, monkeypatch, learner):
    def get_partition_sizes(training_set, estimator):
        return [
            row["count"]
            for row in training_set.rows.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]

    monkeypatch.setattr(learners, "MOST_TREE_ENTRIES_PER_TASK", 10_000, raising=False)
    monkeypatch.setattr(TrainingSet, "fit", get_partition_sizes)
    for num_rows in (1_000, 4_000):
        (sizes,) = learner.fit(
            TrainingSet(
                make_labelled_rows(spark, num_rows, 50, partitions=2), num_rows, 0, {}
            )
        ).models
        assert sum(sizes) == num_rows and max(sizes) * 50 < 13_000


def test_deep_forest_aggregates_node_statistics_from_fewer_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        TrainingSet, "fit", lambda training_set, subforest: training_set.rows
    )
    training_set = TrainingSet(
        make_labelled_rows(spark, 1_000, 2, partitions=4), 1_000, 0, {}
    )
    (shallow_df,), (deep_df,) = (
        Forest(trees=1, depth=depth).fit(training_set).models for depth in (12, 14)
    )
    assert (
        shallow_df.rdd.getNumPartitions(),
        deep_df.rdd.getNumPartitions(),
        deep_df.count(),
    ) == (4, 2, 1_000)


def test_shallow_forest_is_identical_without_node_id_cache(spark):
    training_set = TrainingSet(
        make_labelled_rows(spark, 200, 2, partitions=2), 200, 0, {}
    )
    estimator = Forest(trees=2, depth=3).estimator(training_set)
    uncached, cached = (
        estimator.fit(training_set.rows, params)
        for params in ({}, {estimator.cacheNodeIds: True})
    )
    assert (
        not uncached.getCacheNodeIds()
        and uncached.toDebugString == cached.toDebugString
    )


def measure_max_task_entries(spark, monkeypatch, learner):
    monkeypatch.setattr(learners, "TRIED_ENTRIES_PER_TASK", 10_000, raising=False)
    monkeypatch.setattr(
        TrainingSet, "fit", lambda training_set, estimator: training_set.rows
    )
    (df,) = learner.fit(
        TrainingSet(make_labelled_rows(spark, 1_000, 50, partitions=2), 1_000, 0, {})
    ).models
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1_000
    return max(sizes) * 50


def test_forest_considering_all_features_of_wide_data_uses_small_partitions(
    spark, monkeypatch
):
    assert (
        measure_max_task_entries(spark, monkeypatch, Forest(trees=2, depth=2)) < 13_000
    )


def test_boosting_on_wide_data_uses_small_partitions(spark, monkeypatch):
    assert (
        measure_max_task_entries(spark, monkeypatch, learners.SHALLOW_BOOSTING) < 13_000
    )


def test_forest_clusters_similar_rows_into_balanced_deterministic_partitions(
    spark, monkeypatch
):
    df = spark.range(6_000, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 0D, id % 16) AS label", "1D AS weight"
    )
    training_set = TrainingSet(
        df.withColumn("features", array_to_vector(F.array("label"))), 6_000, 0, {}
    )
    forest = Forest(trees=9, depth=8)
    original_fit = TrainingSet.fit

    def capture_partition_layout(dataset, estimator):
        if estimator.getNumTrees() != forest.trees:
            return original_fit(dataset, estimator)
        return dataset.rows.select(
            "id", "label", F.spark_partition_id().alias("task")
        ).toPandas()

    monkeypatch.setattr(learners, "PILOT_ROWS", 1_000, raising=False)
    monkeypatch.setattr(TrainingSet, "fit", capture_partition_layout)
    (layout,), (rerun_layout,) = (
        forest.fit(training_set).models,
        forest.fit(training_set).models,
    )
    assert sorted(layout.id) == list(range(6_000)) and layout.equals(rerun_layout)
    assert (layout.label.diff() != 0).sum() == layout.label.nunique() == 9
    assert layout.task.value_counts().tolist() == pytest.approx([1_500] * 4, rel=0.1)


@pytest.mark.parametrize(
    "learner", [Forest(trees=3, depth=2), Boosted(trees=2, depth=2)]
)
@pytest.mark.parametrize("width, is_dense", [(30, True), (3_000, False)])
def test_ensembles_densify_low_dimensional_vectors_for_scoring(
    spark, monkeypatch, learner, width, is_dense
):
    rows = [
        (i, i % 3 * 1.0, 1.0, Vectors.sparse(width, {i % 3: 1.0})) for i in range(60)
    ]
    df = (
        spark.createDataFrame(rows, ["id", "label", "weight", "features"])
        .coalesce(1)
        .cache()
    )
    predictor = learner.fit(TrainingSet(df, len(rows), 0, {}))
    (model,), captured_vectors = predictor.models, []
    expected = model.transform(df).collect()
    original_transform = type(model).transform

    def spy_transform(self, input_df, params):
        captured_vectors.append(
            input_df.first()[params.get(self.featuresCol, "features")]
        )
        return original_transform(self, input_df, params)

    monkeypatch.setattr(type(model), "transform", spy_transform)
    assert predictor.predict(df, "prediction").collect() == expected
    assert [isinstance(vector, DenseVector) for vector in captured_vectors] == [
        is_dense
    ]


def test_subforests_score_sequentially_without_shuffling_or_changing_predictions(spark):
    training_set = TrainingSet(
        make_labelled_rows(spark, 200, 2, partitions=2), 200, 0, {}
    )
    models = tuple(
        training_set.fit(Forest(trees=2, depth=3).estimator(training_set).setSeed(seed))
        for seed in range(4)
    )
    scored_df = Groves(models).predict(training_set.rows, "estimate")
    plan = physical_plan(scored_df)
    assert plan.count("Sort [") == 3 and "Exchange" not in plan
    mean = (
        sum(
            model.transform(training_set.rows)
            .select("prediction")
            .toPandas()
            .prediction
            for model in models
        )
        / 4
    )
    assert scored_df.select("id", "estimate").collect() == list(enumerate(mean))
