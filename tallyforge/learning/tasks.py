"""Task-specific logic for classification and regression: labels, output decoding and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import most_likely_class
from tallyforge.functions.columns import constant_array
from tallyforge.functions.numeric import clip
from tallyforge.learning import metrics
from tallyforge.workspace import materialize


@dataclass(frozen=True)
class Classes:
    """A model's class labels, in the same order as its probabilities, and their SQL type."""

    values: Sequence[Any] = ()
    type: str = "int"

    def array(self) -> Column:
        """Return the class labels as an array literal."""
        return constant_array(self.values, self.type)

    def place_of(self, column: str) -> Column:
        """Return the 0-based class index of the value in ``column``."""
        return (F.array_position(self.array(), F.col(column)) - 1).cast("int")


@dataclass(frozen=True)
class Oversampling:
    """Oversample each class with at least ``smallest_class`` training rows to the size of the majority class.

    Synthetic rows are interpolated between a sample and one of its ``neighbours`` nearest neighbours (SMOTE); with 0
    neighbours, rows are duplicated. ``sparse`` avoids densifying wide, non-negative vectors such as TF-IDF weights.
    """

    neighbours: int = 5
    smallest_class: int = 2
    sparse: bool = False


@dataclass(frozen=True)
class Classification:
    """Classification task that selects the candidate with the highest ``select_by`` metric (``f1`` or ``accuracy``).

    If ``binary``, the labels are 0 and 1, and precision, recall and F1 are reported for class 1, which is predicted
    when its probability is > 0.5 (>= 0.5 with ``ties_positive``). Otherwise, metrics are weighted by class support.
    ``stratify`` enables a stratified train/test split, and ``balance`` gives each class the same total weight.
    """

    binary: bool = True
    select_by: str = "f1"
    stratify: bool = True
    balance: bool = False
    oversampling: Oversampling | None = None
    ties_positive: bool = False

    def read_output(self, output: Column, classes: Classes) -> dict[str, Column]:
        """Return ``predicted``, ``confidence``, ``probabilities`` and, if binary, the class 1 ``probability``."""
        if self.binary:
            is_positive = output[1] >= 0.5 if self.ties_positive else output[1] > 0.5
            prediction_cols = {
                "probability": output[1],
                "predicted": is_positive.cast("int"),
            }
        else:
            prediction_cols = {"predicted": most_likely_class(output, classes.array())}
        return {
            **prediction_cols,
            "confidence": F.array_max(output),
            "probabilities": output,
        }

    def judge(self, predictions_df: DataFrame) -> dict[str, DataFrame]:
        """Compute the leaderboard, per-class metrics and confusion matrix from each model's test predictions."""
        counts_df = materialize(metrics.confusion_counts(predictions_df, ["model"]))
        class_metrics_df = metrics.class_metrics(counts_df, ["model"])
        weight = (F.col("label") == 1).cast("int") if self.binary else F.col("support")
        return {
            "leaderboard": metrics.summarise_classes(
                class_metrics_df, weight, ["model"]
            ),
            "class_metrics": class_metrics_df,
            "confusion_matrix": metrics.confusion_matrix(counts_df, ["model"]),
        }

    def curves(
        self, predictions_df: DataFrame, classes: Classes
    ) -> dict[str, DataFrame]:
        """Compute one-vs-rest ROC curves, precision-recall curves and ROC AUC for each model."""
        label_scores = F.arrays_zip(
            classes.array().alias("label"), F.col("probabilities").alias("score")
        )
        scores_df = predictions_df.select("model", "actual", F.inline(label_scores))
        if self.binary:
            scores_df = scores_df.filter(F.col("label") == 1)
        curves_df = metrics.threshold_curves(
            scores_df, F.col("actual") == F.col("label"), "score", ["model", "label"]
        )
        return {
            "curves": curves_df,
            "roc_auc": metrics.roc_auc(curves_df, ["model", "label"]),
        }

    def merit(self, test_metrics: dict[str, float]) -> float:
        """Return the model selection score; higher is better."""
        return test_metrics[self.select_by]


@dataclass(frozen=True)
class OrdinalRegression(Classification):
    """Encode the sorted classes as ordinal indices 0, 1, ... and predict the index by regression.

    ``actual`` is replaced by its index. The raw prediction is ``score``, which is rounded for evaluation.
    """

    binary: bool = False

    def read_output(self, output: Column, classes: Classes) -> dict[str, Column]:
        """Return the unclipped ``score`` and ``predicted``, the score rounded half to even."""
        return {"score": output, "predicted": F.bround(output).cast("int")}

    def curves(
        self, predictions_df: DataFrame, classes: Classes
    ) -> dict[str, DataFrame]:
        """Return no curves, since ordinal regression has no decision threshold to vary."""
        return {}


@dataclass(frozen=True)
class Regression:
    """Regression task that clips predictions to [``low``, ``high``] and selects the candidate with the lowest RMSE."""

    low: float | None = None
    high: float | None = None

    def read_output(self, output: Column, classes: Classes) -> dict[str, Column]:
        """Return the clipped output as ``predicted``."""
        return {"predicted": clip(output, self.low, self.high)}

    def judge(self, predictions_df: DataFrame) -> dict[str, DataFrame]:
        """Compute the leaderboard from each model's test predictions."""
        return {"leaderboard": metrics.regression_metrics(predictions_df, ["model"])}

    def curves(
        self, predictions_df: DataFrame, classes: Classes
    ) -> dict[str, DataFrame]:
        """Return no curves, since regression has no decision threshold to vary."""
        return {}

    def merit(self, test_metrics: dict[str, float]) -> float:
        """Return the model selection score (negative RMSE); higher is better."""
        return -test_metrics["rmse"]


Task = Classification | Regression
