"""A common interface for fitted models.

A predictor adds a single column: the predicted value for regression, or an array of class probabilities.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import normalize_weights
from tallyforge.learning.layout import buffer_partitions, sort_in_runs
from tallyforge.learning.vectors import FEATURES
from tallyforge.operators.matrices import as_matrix
from tallyforge.operators.neighbours import Search, nearest_neighbours
from tallyforge.parallel import run_concurrently
from tallyforge.sources import files
from tallyforge.workspace import materialize, resolve_output_dir

MANIFEST = "predictor.json"
ORDERING_TREES = 4
TREE_OUTPUTS = ("predictionCol", "rawPredictionCol", "probabilityCol", "leafCol")
# Every tree split has to search a sparse vector for its feature. Up to this size, densifying it once is cheaper.
MAX_DENSE_ENTRIES = 64
DENSE_FEATURES = "_dense_features"


class Predictor(ABC):
    """Base class for fitted models."""

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Score each row's ``features`` and add the predicted value or class probabilities as ``output_col``."""

    def in_scoring_order(self, df: DataFrame) -> DataFrame:
        """Return the rows in the order that makes ``predict`` fastest."""
        return df

    def importances(self) -> np.ndarray | None:
        """Return the feature importances, or ``None`` if the model does not provide them."""
        return None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the predictor to a new folder that ``load_predictor`` can read."""
        details = self.write_parts(spark, folder)
        files.write_json(
            spark,
            f"{folder}/{MANIFEST}",
            {"kind": type(self).__name__, "details": details},
        )

    @abstractmethod
    def write_parts(self, spark: SparkSession, folder: str) -> dict:
        """Write the model artifacts and return the arguments that ``read_parts`` needs."""

    @classmethod
    @abstractmethod
    def read_parts(cls, spark: SparkSession, folder: str, **details) -> Predictor:
        """Load a predictor from the artifacts written by ``write_parts``."""


@dataclass(frozen=True)
class MllibModels(Predictor):
    """MLlib models of the same type whose outputs are combined.

    In batch scoring, each task scores its whole partition with one model before moving to the next, because one
    model's trees fit in the CPU cache while those of all models would not.
    """

    models: tuple[Model, ...]

    @abstractmethod
    def combine(self, outputs: list[Column]) -> Column:
        """Combine the per-model outputs into a single column."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        temp_cols = [f"{output_col}_{i}" for i in range(len(self.models))]
        features_col = FEATURES
        if (
            hasattr(type(self.models[0]), "treeWeights")
            and self.models[0].numFeatures <= MAX_DENSE_ENTRIES
        ):
            features_col = DENSE_FEATURES
            df = df.withColumn(features_col, array_to_vector(vector_to_array(FEATURES)))
        for model, temp_col in zip(self.models, temp_cols):
            if temp_col != temp_cols[0] and not df.isStreaming:
                df = buffer_partitions(df)
            df = _with_output(model, df, features_col, temp_col)
        return df.withColumn(
            output_col, self.combine([F.col(c) for c in temp_cols])
        ).drop(*temp_cols, DENSE_FEATURES)

    def write_parts(self, spark: SparkSession, folder: str) -> dict:
        run_concurrently(
            spark,
            (
                partial(model.save, f"{folder}/{i}")
                for i, model in enumerate(self.models)
            ),
        )
        return {"model_class": type(self.models[0]).__name__, "count": len(self.models)}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, model_class: str, count: int
    ) -> MllibModels:
        mllib_cls = getattr(classification, model_class, None) or getattr(
            regression, model_class
        )
        return cls(
            tuple(
                run_concurrently(
                    spark,
                    (partial(mllib_cls.load, f"{folder}/{i}") for i in range(count)),
                )
            )
        )


def _with_output(
    model: Model, df: DataFrame, features_col: str, output_col: str
) -> DataFrame:
    def apply_model(params: dict) -> DataFrame:
        return model.transform(df, {model.featuresCol: features_col, **params})

    if isinstance(model, classification.DecisionTreeClassificationModel):
        # Laplace smoothing preserves the predicted class but stops tiny leaves from giving probabilities of 0 or 1.
        params = {
            model.predictionCol: "",
            model.rawPredictionCol: output_col,
            model.probabilityCol: "",
        }
        smoothed_counts = F.transform(
            vector_to_array(output_col), lambda count: count + 1
        )
        return apply_model(params).withColumn(
            output_col, normalize_weights(smoothed_counts)
        )
    if isinstance(model, classification.ProbabilisticClassificationModel):
        params = {
            model.predictionCol: "",
            model.rawPredictionCol: "",
            model.probabilityCol: output_col,
        }
        return apply_model(params).withColumn(output_col, vector_to_array(output_col))
    if isinstance(model, classification.ClassificationModel):
        # The sigmoid of a margin is not a calibrated probability, but it preserves the ranking and predicted class.
        margins_df = apply_model(
            {model.predictionCol: "", model.rawPredictionCol: output_col}
        )
        return margins_df.withColumn(
            output_col,
            F.transform(vector_to_array(output_col), lambda x: 1 / (1 + F.exp(-x))),
        )
    return apply_model({model.predictionCol: output_col})


class SingleModel(MllibModels):
    """A predictor that wraps a single MLlib model."""

    def combine(self, outputs: list[Column]) -> Column:
        return outputs[0]

    def coefficients(self) -> np.ndarray:
        """Return the coefficients of a linear model for regression or binary classification."""
        return self.models[0].coefficients.toArray()

    def importances(self) -> np.ndarray | None:
        (model,) = self.models
        if hasattr(type(model), "featureImportances"):
            return model.featureImportances.toArray()
        if isinstance(model, classification.LogisticRegressionModel):
            return np.abs(model.coefficientMatrix.toArray()).mean(axis=0)
        return (
            np.abs(self.coefficients())
            if hasattr(type(model), "coefficients")
            else None
        )


class Groves(MllibModels):
    """A random forest trained as several subforests. All trees are weighted equally."""

    def _shares(self) -> list[float]:
        tree_counts = [len(model.treeWeights) for model in self.models]
        return [num_trees / sum(tree_counts) for num_trees in tree_counts]

    def combine(self, outputs: list[Column]) -> Column:
        weights = self._shares()
        if not isinstance(self.models[0], classification.ClassificationModel):
            return sum(weight * output for weight, output in zip(weights, outputs))
        probabilities = (
            F.least(
                sum(weight * output[label] for weight, output in zip(weights, outputs)),
                F.lit(1.0),
            )
            for label in range(self.models[0].numClasses)
        )
        return F.array(*probabilities)

    def in_scoring_order(self, df: DataFrame) -> DataFrame:
        """Sort by leaf in a few trees for cache locality, as rows sharing those leaves take similar paths in all."""
        columns = [f"`{name}`" for name in df.columns]
        trees = self.models[0].trees[:ORDERING_TREES]
        for i, tree in enumerate(trees):
            params = {
                tree.getParam(name): f"_{name}_{i}"
                for name in TREE_OUTPUTS
                if tree.hasParam(name)
            }
            df = tree.transform(df, params)
        leaf_cols = [f"_leafCol_{i}" for i in range(len(trees))]
        if df.isStreaming:
            return sort_in_runs(df.select(*columns, *leaf_cols), leaf_cols).select(
                *columns
            )
        return df.sortWithinPartitions(*leaf_cols).select(*columns)

    def importances(self) -> np.ndarray:
        return np.average(
            [model.featureImportances.toArray() for model in self.models],
            0,
            self._shares(),
        )

    def with_tree_spread(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the population standard deviation of a regression forest's per-tree predictions."""
        spark = df.sparkSession
        values_by_subforest = run_concurrently(
            spark, (partial(_leaf_estimates, spark, model) for model in self.models)
        )
        values_by_tree = [
            tree_values
            for subforest_values in values_by_subforest
            for tree_values in subforest_values
        ]
        tree_offsets = np.cumsum([0, *map(len, values_by_tree[:-1])])
        leaf_values_bc = spark.sparkContext.broadcast(np.concatenate(values_by_tree))

        @F.arrow_udf("double")
        def compute_stddev(leaf_indices: pa.Array) -> pa.Array:
            return pa.array(
                leaf_values_bc.value[
                    as_matrix(leaf_indices).astype(int) + tree_offsets
                ].std(axis=1)
            )

        leaf_cols = [f"_leaves_{i}" for i in range(len(self.models))]
        for model, leaf_col in zip(self.models, leaf_cols):
            df = model.transform(df, {model.predictionCol: "", model.leafCol: leaf_col})
        return df.withColumn(
            output_col, compute_stddev(F.concat(*map(vector_to_array, leaf_cols)))
        ).drop(*leaf_cols)


def _leaf_estimates(spark: SparkSession, forest: Model) -> list[np.ndarray]:
    """Return each tree's leaf predictions from left to right, read from the forest's saved node table."""
    folder = resolve_output_dir(spark, "forest")
    forest.save(folder)
    leaves_df = spark.read.parquet(f"{folder}/data").filter("nodeData.leftChild < 0")
    leaf_table = leaves_df.select(
        "treeID", "nodeData.id", "nodeData.prediction"
    ).toArrow()
    leaf_table = leaf_table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return np.split(
        leaf_table["prediction"].to_numpy(),
        np.flatnonzero(np.diff(leaf_table["treeID"].to_numpy())) + 1,
    )


class OneAgainstRest(MllibModels):
    """One binary ensemble per class, with probabilities normalized to sum to 1."""

    def combine(self, outputs: list[Column]) -> Column:
        return normalize_weights(F.array(*(output[1] for output in outputs)))

    def importances(self) -> np.ndarray:
        return np.mean(
            [model.featureImportances.toArray() for model in self.models], axis=0
        )


def vote(neighbours_df: DataFrame, classes: int) -> DataFrame:
    """Compute each query's class vote ``shares`` and ``radius`` from its labelled nearest neighbours.

    Votes are weighted by inverse distance. If any neighbours are at distance 0, only those vote, with equal weight.
    """
    exact_match_weight = F.when(F.col("distance") == 0, 1.0)
    inverse_distance = F.try_divide(F.lit(1.0), "distance")

    def vote_share(label: int, weight: Column) -> Column:
        return F.try_divide(
            F.sum(weight * (F.col("label") == label).cast("int")), F.sum(weight)
        )

    shares = (
        F.coalesce(vote_share(i, exact_match_weight), vote_share(i, inverse_distance))
        for i in range(classes)
    )
    return neighbours_df.groupBy("query_id").agg(
        F.array(*shares).alias("shares"), F.max("distance").alias("radius")
    )


@dataclass(frozen=True)
class Voters(Predictor):
    """A k-NN classifier that predicts by a vote of the ``count`` nearest labelled training vectors."""

    points: DataFrame
    count: int
    classes: int

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        df = materialize(df.withColumn("_query", F.monotonically_increasing_id()))
        queries_df = df.select(
            F.col("_query").alias("id"), vector_to_array(FEATURES).alias("vector")
        )
        votes_df = vote(
            nearest_neighbours(queries_df, self.points, Search(self.count)),
            self.classes,
        )
        predictions_df = votes_df.select(
            F.col("query_id").alias("_query"), F.col("shares").alias(output_col)
        )
        return df.join(predictions_df, "_query").drop("_query")

    def write_parts(self, spark: SparkSession, folder: str) -> dict:
        self.points.write.parquet(f"{folder}/points")
        return {"count": self.count, "classes": self.classes}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, count: int, classes: int
    ) -> Voters:
        return cls(spark.read.parquet(f"{folder}/points"), count, classes)


def load_predictor(spark: SparkSession, folder: str) -> Predictor:
    """Load a saved predictor."""
    manifest = files.read_json(spark, f"{folder}/{MANIFEST}")
    predictor_classes = {
        cls.__name__: cls for cls in (SingleModel, Groves, OneAgainstRest, Voters)
    }
    return predictor_classes[manifest["kind"]].read_parts(
        spark, folder, **manifest["details"]
    )
