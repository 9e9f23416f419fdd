"""Model types that a recipe can list as candidates, and their training logic."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED, uniform
from tallyforge.learning.layout import repartition_by_leaves
from tallyforge.learning.predictors import (
    Groves,
    OneAgainstRest,
    Predictor,
    SingleModel,
    Voters,
)
from tallyforge.learning.vectors import FEATURES, nominal_metadata
from tallyforge.parallel import MAX_CONCURRENT_ACTIONS, run_concurrently
from tallyforge.workspace import materialize

SPLIT_CANDIDATES = 32
LEAST_NODES_PER_GROVE = 60_000
SUBFOREST_TASKS_PER_CORE = 4
# Regression tasks shuffle statistics for every feature and node. From this depth on, these exceed a small task's input.
DEEP_FOREST_DEPTH = 14
DEEP_FOREST_ROWS_PER_TASK = 250_000
# Up to this depth, traversing a tree again costs no more than caching each row's node ID for every tree.
MAX_UNCACHED_DEPTH = 10
# The pilot forest only determines row order. It trains on about this many rows and is skipped for smaller datasets.
PILOT_ROWS = 50_000
PILOT_TREES = 4
PILOT_DEPTH = 10
# Tree training caches four bytes per vector entry, regardless of sparsity.
MOST_TREE_ENTRIES_PER_TASK = 1 << 26
# When splits consider most features, every pass reads most entries. Smaller tasks spread that work over more cores,
# but each shuffles its own statistics, so the task count is capped and task size grows beyond the cap.
TRIED_ENTRIES_PER_TASK = 1 << 24
MAX_SMALL_TASKS = 12
# Every boosting task is serialized with all trees built since the last checkpoint.
ROUNDS_PER_CHECKPOINT = 4
# Below this row count, a boosting job's startup overhead exceeds its run time.
MIN_ROWS_TO_COMPACT = 20_000


@dataclass(frozen=True)
class TrainingSet:
    """Training data with ``size`` rows and the columns ``id``, ``label``, ``weight`` and ``features``.

    ``classes`` is the number of classes (labelled 0, 1, ...), or 0 for regression. ``unordered`` maps the vector
    index of each nominal feature to its cardinality.
    """

    rows: DataFrame
    size: int
    classes: int
    unordered: Mapping[int, int]

    def fit(self, estimator: Estimator) -> Model:
        """Fit an MLlib estimator on all rows."""
        return estimator.setWeightCol("weight").fit(self.rows)

    def for_trees(self, tries_most: bool = False) -> TrainingSet:
        """Increase the partition count if wide feature vectors would put too many entries in one partition."""
        num_features = self._width()
        num_partitions = math.ceil(
            self.size * num_features / MOST_TREE_ENTRIES_PER_TASK
        )
        if tries_most:
            num_partitions = max(
                num_partitions,
                min(
                    math.ceil(self.size * num_features / TRIED_ENTRIES_PER_TASK),
                    MAX_SMALL_TASKS,
                ),
            )
        if num_partitions <= 1 or num_partitions <= self.rows.rdd.getNumPartitions():
            return self
        return self._in_tasks(num_partitions)

    def merged(self, rows_per_partition: int) -> TrainingSet:
        """Merge small partitions up to about ``rows_per_partition`` rows each, but never into a single partition."""
        num_partitions = max(math.ceil(self.size / rows_per_partition), 2)
        return (
            self._in_tasks(num_partitions)
            if num_partitions < self.rows.rdd.getNumPartitions()
            else self
        )

    def arranged(self, pilot: Estimator) -> TrainingSet:
        """Cluster rows by their leaves in a small ``pilot`` forest, preserving the partition count."""
        if self.size <= PILOT_ROWS:
            return self
        sample = replace(
            self,
            rows=self.rows.filter(
                uniform("pilot", DEFAULT_SEED, "id") * self.size < PILOT_ROWS
            ),
        )
        return replace(
            self,
            rows=repartition_by_leaves(
                self.rows, sample.fit(pilot), self.rows.rdd.getNumPartitions()
            ),
        )

    def _width(self) -> int:
        return (
            self.rows.schema[FEATURES].metadata.get("ml_attr", {}).get("num_attrs", 0)
        )

    def _in_tasks(self, num_partitions: int) -> TrainingSet:
        return replace(
            self,
            rows=materialize(
                self.rows.repartition(num_partitions, "id").sortWithinPartitions("id")
            ),
        )

    def copies_as_weights(self) -> TrainingSet:
        """Deduplicate all-nominal rows and sum their weights, if that removes about half the rows or more.

        A learner that neither samples nor counts rows computes the same sums, up to rounding. Data with numeric
        features is left unchanged, because MLlib derives their split thresholds from a sample.
        """
        if (
            self.size < MIN_ROWS_TO_COMPACT
            or not 0 < len(self.unordered) == self._width()
        ):
            return self
        dedup_cols = ("label", "weight", FEATURES)
        if (
            2
            * self.rows.agg(F.approx_count_distinct(F.xxhash64(*dedup_cols))).first()[0]
            > self.size
        ):
            return self
        grouped_df = self.rows.groupBy(*dedup_cols).agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        weighted_df = materialize(
            grouped_df.withColumn("weight", F.col("weight") * F.col("copies")).drop(
                "copies"
            )
        )
        num_rows = weighted_df.count()
        num_partitions = math.ceil(
            self.rows.rdd.getNumPartitions() * num_rows / self.size
        )
        return replace(self, rows=weighted_df, size=num_rows)._in_tasks(num_partitions)

    def against_rest(self, label: int) -> TrainingSet:
        """Binarize the labels for one-vs-rest training: 1 for ``label`` and 0 for all other classes."""
        binary_df = self.rows.withColumn(
            "label", (F.col("label") == label).cast("double")
        )
        return replace(
            self, rows=binary_df.withMetadata("label", nominal_metadata(2)), classes=2
        )


class Learner(ABC):
    """Base class for a model type and its hyperparameters."""

    name: ClassVar[str]

    @abstractmethod
    def fit(self, training_set: TrainingSet) -> Predictor:
        """Fit a model on the full training set."""


class MllibLearner(Learner):
    """A learner backed by a single MLlib estimator."""

    @abstractmethod
    def estimator(self, training_set: TrainingSet) -> Estimator:
        """Build the estimator with this learner's hyperparameters."""

    def fit(self, training_set: TrainingSet) -> Predictor:
        return SingleModel((training_set.fit(self.estimator(training_set)),))


@dataclass(frozen=True)
class Linear(MllibLearner):
    """Least-squares regression. A tiny ridge penalty handles collinear features, such as a full one-hot encoding."""

    name: ClassVar[str] = "linear"

    def estimator(self, training_set: TrainingSet) -> Estimator:
        return regression.LinearRegression(regParam=1e-6)


def _regularization_params(training_set: TrainingSet, c: float) -> dict:
    return {
        "regParam": 1 / (c * training_set.size),
        "standardization": False,
        "tol": 1e-4,
    }


@dataclass(frozen=True)
class Logistic(MllibLearner):
    """Logistic regression with an L2 penalty; ``c`` weights the total loss relative to half the squared norm."""

    name: ClassVar[str] = "logistic"
    c: float = 1.0

    def estimator(self, training_set: TrainingSet) -> Estimator:
        return classification.LogisticRegression(
            **_regularization_params(training_set, self.c)
        )


@dataclass(frozen=True)
class LinearSvm(MllibLearner):
    """A linear support vector machine for binary classification; ``c`` has the same meaning as in ``Logistic``."""

    name: ClassVar[str] = "svm"
    c: float = 1.0

    def estimator(self, training_set: TrainingSet) -> Estimator:
        return classification.LinearSVC(**_regularization_params(training_set, self.c))


@dataclass(frozen=True)
class NaiveBayes(MllibLearner):
    """Naive Bayes: ``multinomial`` for term weights, ``gaussian`` for continuous features."""

    name: ClassVar[str] = "naive_bayes"
    distribution: str = "multinomial"
    smoothing: float = 1.0

    def estimator(self, training_set: TrainingSet) -> Estimator:
        return classification.NaiveBayes(
            modelType=self.distribution, smoothing=self.smoothing
        )


def _tree_params(training_set: TrainingSet, depth: int, leaf_rows: int) -> dict:
    max_bins = max([SPLIT_CANDIDATES, *training_set.unordered.values()])
    return {
        "maxDepth": depth,
        "minInstancesPerNode": leaf_rows,
        "maxBins": max_bins,
        "seed": DEFAULT_SEED,
    }


@dataclass(frozen=True)
class Tree(MllibLearner):
    """A decision tree with at least ``leaf_rows`` rows per leaf."""

    name: ClassVar[str] = "tree"
    depth: int
    leaf_rows: int = 1

    def estimator(self, training_set: TrainingSet) -> Estimator:
        estimator_cls = (
            classification.DecisionTreeClassifier
            if training_set.classes
            else regression.DecisionTreeRegressor
        )
        return estimator_cls(**_tree_params(training_set, self.depth, self.leaf_rows))

    def fit(self, training_set: TrainingSet) -> Predictor:
        return super().fit(training_set.for_trees())


@dataclass(frozen=True)
class Forest(MllibLearner):
    """A random forest. Each split considers sqrt(n) of the n features, or all of them for regression.

    Between passes, MLlib processes every node of a forest in a single thread. Since the trees are independent, a
    large forest is trained as concurrent subforests, each with its own seed and on all rows. The subforest count
    depends only on the hyperparameters, so the same data gives the same forest on any cluster. Each subforest caches
    its own copy of the data, so concurrency is limited to what is needed to keep the cores busy.
    """

    name: ClassVar[str] = "forest"
    trees: int
    depth: int
    leaf_rows: int = 1

    def estimator(self, training_set: TrainingSet) -> Estimator:
        estimator_cls = (
            classification.RandomForestClassifier
            if training_set.classes
            else regression.RandomForestRegressor
        )
        params = _tree_params(training_set, self.depth, self.leaf_rows)
        strategy = "sqrt" if training_set.classes else "all"
        cache_node_ids = self.depth > MAX_UNCACHED_DEPTH
        return estimator_cls(
            numTrees=self.trees,
            featureSubsetStrategy=strategy,
            cacheNodeIds=cache_node_ids,
            **params,
        )

    def fit(self, training_set: TrainingSet) -> Groves:
        if self.depth >= DEEP_FOREST_DEPTH and not training_set.classes:
            training_set = training_set.merged(DEEP_FOREST_ROWS_PER_TASK)
        training_set = training_set.for_trees(tries_most=not training_set.classes)
        training_set = training_set.arranged(
            Forest(PILOT_TREES, min(self.depth, PILOT_DEPTH)).estimator(training_set)
        )
        max_nodes = self.trees * 2 ** (self.depth + 1)
        num_subforests = min(
            math.ceil(max_nodes / LEAST_NODES_PER_GROVE),
            MAX_CONCURRENT_ACTIONS,
            self.trees,
        )
        subforests = (
            self.estimator(training_set)
            .setNumTrees((self.trees + i) // num_subforests)
            .setSeed(DEFAULT_SEED + i * 2**32)
            for i in range(num_subforests)
        )
        fit_jobs = (partial(training_set.fit, subforest) for subforest in subforests)
        spark = training_set.rows.sparkSession
        num_partitions = max(training_set.rows.rdd.getNumPartitions(), 1)
        max_concurrency = max(
            SUBFOREST_TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            // num_partitions,
            1,
        )
        return Groves(tuple(run_concurrently(spark, fit_jobs, max_concurrency)))


@dataclass(frozen=True)
class Boosted(MllibLearner):
    """Gradient-boosted trees, sampling ``row_share`` of rows per round and ``feature_share`` of features per split.

    There is no early stopping. With three or more classes, one-vs-rest ensembles are trained concurrently.
    """

    name: ClassVar[str] = "boosted"
    trees: int
    depth: int
    rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0

    def estimator(self, training_set: TrainingSet) -> Estimator:
        estimator_cls = (
            classification.GBTClassifier
            if training_set.classes
            else regression.GBTRegressor
        )
        return estimator_cls(
            maxIter=self.trees,
            stepSize=self.rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            checkpointInterval=ROUNDS_PER_CHECKPOINT,
            **_tree_params(training_set, self.depth, leaf_rows=1),
        )

    def fit(self, training_set: TrainingSet) -> Predictor:
        if self.row_share == 1:
            training_set = training_set.copies_as_weights()
        training_set = training_set.for_trees(tries_most=self.feature_share > 0.5)
        if training_set.classes <= 2:
            return super().fit(training_set)
        binary_sets = map(training_set.against_rest, range(training_set.classes))
        fit_jobs = (
            partial(binary_set.fit, self.estimator(binary_set))
            for binary_set in binary_sets
        )
        return OneAgainstRest(
            tuple(run_concurrently(training_set.rows.sparkSession, fit_jobs))
        )


SHALLOW_BOOSTING = Boosted(trees=300, depth=5, row_share=0.8, feature_share=0.7)
DEEP_BOOSTING = Boosted(trees=500, depth=8, row_share=0.8, feature_share=0.8)


@dataclass(frozen=True)
class Neighbours(Learner):
    """k-NN classification by a distance-weighted vote of the ``count`` nearest training rows."""

    name: ClassVar[str] = "neighbours"
    count: int = 7

    def fit(self, training_set: TrainingSet) -> Predictor:
        points_df = training_set.rows.select(
            "id", vector_to_array(FEATURES).alias("vector"), "label"
        )
        return Voters(points_df, self.count, training_set.classes)
