"""Evaluation metrics for DataFrames of ``actual`` and ``predicted`` values, optionally computed per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column, constant_array
from tallyforge.functions.numeric import ratio_or_zero
from tallyforge.operators.dictionary import MAX_INLINE_ENTRIES
from tallyforge.operators.ordering import number_rows, running_totals

CLASS_MEASURES = ("precision", "recall", "f1")


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``rows`` for each observed pair of actual and predicted class."""
    return predictions_df.groupBy(*by, "actual", "predicted").agg(
        F.count("*").alias("rows")
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand confusion counts to a full matrix, filling unobserved class pairs with zero."""
    labels_df = counts_df.select(
        F.explode(F.array("actual", "predicted")).alias("label")
    ).distinct()
    groups_df = counts_df.select(*by, F.lit(0).alias("rows")).distinct()
    label_rows = labels_df.limit(MAX_INLINE_ENTRIES + 1).collect()
    if len(label_rows) <= MAX_INLINE_ENTRIES:
        labels = constant_array(
            [row[0] for row in label_rows], dict(counts_df.dtypes)["actual"]
        )
        zeros_df = groups_df.withColumn("actual", F.explode(labels)).withColumn(
            "predicted", F.explode(labels)
        )
    else:
        numbered_df = number_rows(labels_df, ["label"])
        positions = F.explode(
            F.sequence(F.lit(1).cast("long"), F.lit(numbered_df.count()))
        )
        actual_df = groups_df.withColumn("position", positions).join(
            numbered_df.toDF("actual", "position"), "position"
        )
        cells_df = actual_df.repartition("position").withColumn("position", positions)
        zeros_df = cells_df.join(
            numbered_df.toDF("predicted", "position"), "position"
        ).drop("position")
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*by, "actual", "predicted")
        .agg(F.sum("rows").alias("rows"))
    )


def class_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 (0 if undefined), ``support`` and ``hits`` per actual or predicted ``label``."""
    is_actual = F.col("label") == F.col("actual")
    is_predicted = F.col("label") == F.col("predicted")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    tp = count_where(is_actual & is_predicted)
    support = count_where(is_actual)
    num_predicted = count_where(is_predicted)
    return (
        counts_df.withColumn(
            "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*by, "label")
        .agg(
            ratio_or_zero(tp, num_predicted).alias("precision"),
            ratio_or_zero(tp, support).alias("recall"),
            ratio_or_zero(2 * tp, support + num_predicted).alias("f1"),
            support.alias("support"),
            tp.alias("hits"),
        )
    )


def summarise_classes(
    per_class_df: DataFrame, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy``, total ``support`` and weighted averages of the per-class metrics."""
    means = (
        ratio_or_zero(F.sum(weight * F.col(name)), F.sum(weight)).alias(name)
        for name in CLASS_MEASURES
    )
    accuracy = F.try_divide(F.sum("hits"), F.sum("support")).alias("accuracy")
    return per_class_df.groupBy(*by).agg(
        accuracy, *means, F.sum("support").alias("support")
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Return a ``class`` row per label and two ``average`` rows (``macro``, ``weighted``), all with the accuracy."""
    per_class_df = class_metrics(counts_df)
    num_correct = F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)
    )
    accuracy = counts_df.agg(F.try_divide(num_correct, F.sum("rows"))).first()[0]
    weights = F.create_map(
        F.lit("macro"), F.lit(1).cast("long"), F.lit("weighted"), "support"
    )
    weighted_df = per_class_df.drop("label").select(
        "*", F.explode(weights).alias("label", "weight")
    )
    averages_df = summarise_classes(weighted_df, F.col("weight"), ["label"])

    def format_report_rows(df: DataFrame, kind: str) -> DataFrame:
        label = F.col("label").cast("string")
        overall_accuracy = F.lit(accuracy).cast("double").alias("accuracy")
        return df.select(
            F.lit(kind).alias("kind"),
            label,
            *CLASS_MEASURES,
            "support",
            overall_accuracy,
        )

    return format_report_rows(per_class_df, "class").unionByName(
        format_report_rows(averages_df, "average")
    )


def threshold_curves(
    df: DataFrame, is_positive: Column, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one ``step`` per distinct score in descending order.

    Rows scoring at or above the ``threshold`` are predicted positive. ``area`` is the step's contribution to
    the ROC AUC, with ties counting half. Division by zero yields null.
    """
    per_score_df = df.groupBy(*by, as_column(score).alias("threshold")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    increments = {"step": F.lit(1), "tp": F.col("positives"), "fp": F.col("negatives")}
    totals = {"all_positives": "tp", "all_negatives": "fp"}
    midpoint_tpr = F.try_divide(F.col("tp") - F.col("positives") / 2, "all_positives")
    return running_totals(
        per_score_df, [F.desc("threshold")], increments, by, totals
    ).select(
        *by,
        "step",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "all_positives").alias("recall"),
        F.try_divide("fp", "all_negatives").alias("fpr"),
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        (midpoint_tpr * F.try_divide("negatives", "all_negatives")).alias("area"),
    )


def roc_auc(curves_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under the ROC curve from the output of ``threshold_curves``."""
    return curves_df.groupBy(*by).agg(F.sum("area").alias("auc"))


def regression_metrics(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, MAE, MSE, RMSE, R-squared and MAPE (as a fraction, over non-zero actual values)."""
    residual = F.col("actual") - F.col("predicted")
    mse = F.avg(residual * residual)
    return predictions_df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(residual)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop("actual"))).alias("r2"),
        F.avg(F.abs(F.try_divide(residual, "actual"))).alias("mape"),
    )
