"""Smoothed target encoding for categorical columns of any cardinality.

Encoding a row with its own label would cause target leakage. Labelled rows are therefore split into folds, and
each row is encoded with out-of-fold statistics. New rows are encoded with statistics from all folds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyforge.functions.columns import ColumnLike, as_column, constant_array
from tallyforge.operators.joins import fits_broadcast, lookup_join
from tallyforge.operators.schema import columns_of_type
from tallyforge.sources import files
from tallyforge.sources.store import VersionedDirectory
from tallyforge.workspace import materialize

FOLDS = 5
SMOOTHING = 10.0


@dataclass(frozen=True)
class TargetStatistics:
    """Per-category label statistics for target encoding.

    ``values`` has one row per ``column_name`` and ``value`` (cast to string), with the labelled row count (``rows``),
    the label sum (``total``) and their out-of-fold equivalents (``without_fold``, indexed by fold). ``mean`` and
    ``means_without_fold`` are the global and out-of-fold label means, or ``None`` where there are no rows.
    """

    values: DataFrame
    mean: float | None
    means_without_fold: Sequence[float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label_col: str,
        fold_col: str,
        num_folds: int = FOLDS,
    ) -> TargetStatistics:
        """Fit all columns in one aggregation, skipping null labels and folds. Folds must be below ``num_folds``."""
        labelled_df = df.filter(
            F.col(label_col).isNotNull() & F.col(fold_col).isNotNull()
        )
        labels = [
            F.col("label"),
            *(
                F.when(F.col("fold") != fold, F.col("label"))
                for fold in range(num_folds)
            ),
        ]
        categories = (
            F.struct(
                F.lit(name).alias("column_name"), _cast_to_string(name).alias("value")
            )
            for name in columns
        )
        train_df = labelled_df.select(
            F.col(label_col).cast("double"), fold_col, F.array(*categories)
        ).toDF("label", "fold", "cells")
        full_stats, *out_of_fold_stats = (
            F.struct(F.count(label).alias("rows"), F.sum(label).alias("total"))
            for label in labels
        )
        stats_df = (
            train_df.select("label", "fold", F.inline("cells"))
            .groupBy("column_name", "value")
            .agg(
                full_stats.alias("whole"),
                F.array(*out_of_fold_stats).alias("without_fold"),
            )
            .select("column_name", "value", "whole.*", "without_fold")
        )
        mean, *means_without_fold = train_df.agg(*map(F.avg, labels)).first()
        return cls(materialize(stats_df), mean, means_without_fold)

    def encode(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        fold_col: str | None = None,
        smoothing: float = SMOOTHING,
    ) -> DataFrame:
        """Target-encode each input column into its mapped column in ``output_cols``, excluding the row's own fold.

        Category means are shrunk towards the global mean, which has a weight of ``smoothing`` rows, so unseen
        categories get the global mean. Null is its own category. The result is null only if no training rows apply.
        """
        row_fold = F.col(fold_col).cast("int") if fold_col else F.lit(None).cast("int")
        prior_mean = F.when(row_fold.isNull(), F.lit(self.mean)).otherwise(
            F.get(constant_array(self.means_without_fold, "double"), row_fold)
        )
        category_stats = F.coalesce(
            F.get("_seen.without_fold", row_fold), F.struct("_seen.rows", "_seen.total")
        )
        count, total = (
            F.coalesce(category_stats[name], F.lit(0)) for name in ("rows", "total")
        )
        smoothed_mean = F.coalesce(
            F.try_divide(total + smoothing * prior_mean, count + smoothing), prior_mean
        )

        can_broadcast = fits_broadcast(self.values)
        salt_cols = columns_of_type(df, AtomicType)
        for name, output_col in output_cols.items():
            lookup_df = self.values.filter(F.col("column_name") == name)
            lookup_df = lookup_df.select(
                _key("value"), F.struct("rows", "total", "without_fold").alias("_seen")
            )
            keyed_df = df.select("*", _key(name))
            if can_broadcast:
                joined_df = keyed_df.join(F.broadcast(lookup_df), "_key", "left")
            else:
                joined_df = lookup_join(keyed_df, lookup_df, ["_key"], salt_cols)
            df = joined_df.withColumn(output_col, smoothed_mean).drop("_key", "_seen")
        return df

    def save(self, root: str) -> None:
        """Save the statistics under ``root``, replacing any previous version."""
        spark = self.values.sparkSession
        with VersionedDirectory(spark, root).publish() as folder:
            self.values.write.parquet(f"{folder}/values")
            global_means = {
                "mean": self.mean,
                "means_without_fold": self.means_without_fold,
            }
            files.write_json(spark, f"{folder}/overall.json", global_means)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> TargetStatistics:
        """Load the statistics stored under ``root``. Raise ``FileNotFoundError`` if there are none."""
        folder = VersionedDirectory(spark, root).latest("target encoding")
        return cls(
            spark.read.parquet(f"{folder}/values"),
            **files.read_json(spark, f"{folder}/overall.json"),
        )


def _cast_to_string(column: ColumnLike) -> Column:
    return as_column(column).cast("string")


def _key(column: ColumnLike) -> Column:
    """Build a null-safe string join key, so that nulls are joined and, if skewed, salted like any other value."""
    return F.concat_ws("=", F.lit(""), _cast_to_string(column)).alias("_key")
