"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

The centred rows are indexed into an MLlib ``BlockMatrix``. Its transpose times itself gives the scatter matrix,
which is small enough to decompose on the driver. A second product, with the whitening matrix, projects the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyforge.functions.columns import ColumnLike, constant_array, holds
from tallyforge.functions.numeric import is_finite
from tallyforge.llm.block_rows import build_panels
from tallyforge.operators.matrices import as_list_array, as_matrix
from tallyforge.sources.tables import create_small_dataframe, union_all
from tallyforge.workspace import materialize_as_parquet

HALF_BITS = 32


def is_finite_vector(vector: ColumnLike) -> Column:
    """Return whether an array is non-empty and has no null, NaN or infinite elements."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: holds(is_finite(x)))


def fit_whitening(df: DataFrame, components: int | None = None) -> Whitening:
    """Fit a whitening transform on distinct ``vector`` values, so that duplicates cannot bias the axes.

    Vectors are excluded if they are null or empty, have a null or non-finite element, or differ from the most common
    length (the longer on ties). Zero-variance axes cannot be whitened, so there may be fewer components than
    requested, and none with fewer than two distinct vectors. For equal variances, any orthogonal axes may be chosen.
    Extra columns are ignored, regardless of name.
    """
    distinct_df = materialize_as_parquet(
        df.select("vector").filter(is_finite_vector("vector")).distinct()
    )
    dim_counts = distinct_df.groupBy(F.size("vector").alias("width")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), F.desc("width")).first() or (
        0,
        0,
    )
    if not n_vectors:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    train_df = distinct_df.filter(F.size("vector") == dim)
    sums = _sum_vectors(train_df)
    mean = np.array([total / n_vectors for total in sums])
    panels = build_panels(
        train_df, dim, lambda block: as_matrix(block["vector"]) - mean
    )
    covariance = sum(panel.scatter() for panel in panels) / n_vectors

    variances, axes = np.linalg.eigh(covariance)
    # Smaller variances are rounding error, from the decomposition or from the mean, which shifts all rows equally.
    tolerance = (
        dim * np.finfo(float).eps * variances[-1] + (np.spacing(mean) ** 2).sum()
    )
    selected = np.flatnonzero(variances > tolerance)[::-1][:components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(dim)])
    return Whitening(
        n_vectors,
        sums,
        variances[selected],
        (axes * signs)[:, selected],
        float(covariance.trace()),
    )


@dataclass(frozen=True)
class Whitening:
    """A transform fitted on ``size`` vectors: their ``sums`` (exact for integers) and principal ``axes`` as columns.

    ``variances`` is in descending order, and each axis is oriented so that its largest-magnitude element is positive.
    """

    size: int
    sums: tuple[float, ...]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def project(self, df: DataFrame, keys: Sequence[str] = ("vec_id",)) -> DataFrame:
        """Return the integer ``keys`` columns and the ``whitened`` form of each finite ``vector`` of the fitted length.

        Other rows are dropped. Duplicate rows and null keys are preserved, and extra columns are ignored. The keys
        pass through the matrix product unchanged as additional columns, which avoids a join back to the input.
        """
        key_aliases = [f"key_{i}" for i in range(len(keys))]
        schema = ", ".join(
            [*(f"{name} long" for name in key_aliases), "whitened array<double>"]
        )
        keyed_df = df.select(
            "vector",
            *(
                F.col(key).cast("long").alias(name)
                for key, name in zip(keys, key_aliases)
            ),
        )
        valid_df = keyed_df.filter(
            is_finite_vector("vector") & (F.size("vector") == len(self.sums))
        )
        (dim, n_axes), key_width = self.axes.shape, 2 * len(keys)
        if not n_axes:
            return valid_df.select(*key_aliases, F.array().cast("array<double>")).toDF(
                *keys, "whitened"
            )
        mean = np.array([total / self.size for total in self.sums])
        projection = np.zeros((dim + key_width, n_axes + key_width))
        projection[:dim, :n_axes], projection[dim:, n_axes:] = self.axes / np.sqrt(
            self.variances
        ), np.eye(key_width)

        def to_centred_matrix(block: pa.Table) -> np.ndarray:
            return np.hstack(
                [
                    as_matrix(block["vector"]) - mean,
                    *(_split_int64(block[name]) for name in key_aliases),
                ]
            )

        def to_record_batch(product: np.ndarray) -> pa.RecordBatch:
            key_arrays = (
                _combine_int64(*product[:, i : i + 2].T)
                for i in range(n_axes, n_axes + key_width, 2)
            )
            return pa.record_batch(
                [*key_arrays, as_list_array(product[:, :n_axes])],
                [*key_aliases, "whitened"],
            )

        panels = build_panels(
            materialize_as_parquet(valid_df), dim + key_width, to_centred_matrix
        )
        projected_dfs = [
            panel.times(projection, to_record_batch, schema) for panel in panels
        ]
        return union_all(
            projected_dfs or [create_small_dataframe(df.sparkSession, [], schema)]
        ).toDF(*keys, "whitened")

    def scaled_deviation(self, vector: ColumnLike) -> Column:
        """Return an integer vector's exact squared distance from the mean times ``size**2``; null on int64 overflow."""

        def square_deviation(element: Column, total: Column) -> Column:
            deviation = F.try_subtract(
                F.try_multiply(element, F.lit(self.size).cast("long")), total
            )
            return F.try_multiply(deviation, deviation)

        sums = constant_array(
            [total if abs(total) < 2**63 else None for total in self.sums], "long"
        )
        return F.aggregate(
            F.zip_with(vector, sums, square_deviation),
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, x),
        )


def identity_error(df: DataFrame) -> float | None:
    """Return the max absolute difference between the population covariance of ``whitened`` and the identity matrix."""
    elements = df.select("whitened", F.posexplode("whitened").alias("row", "left"))
    pairs = elements.select(
        "row", "left", F.posexplode("whitened").alias("column", "right")
    )
    abs_error = F.abs(
        F.covar_pop("left", "right") - (F.col("row") == F.col("column")).cast("int")
    )
    return (
        pairs.groupBy("row", "column")
        .agg(abs_error.alias("gap"))
        .agg(F.max("gap"))
        .first()[0]
    )


def _sum_vectors(df: DataFrame) -> tuple[float, ...]:
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    elements = df.select(F.posexplode("vector").alias("place", "entry"))
    totals = elements.groupBy("place").agg(
        F.sum(F.col("entry").cast("decimal(28)" if is_integral else "double"))
    )
    return tuple(
        int(total) if is_integral else total for _, total in sorted(totals.collect())
    )


def _split_int64(keys: pa.ChunkedArray) -> np.ndarray:
    """Split 64-bit integers into high and low halves that doubles represent exactly. A low half of -1 encodes null."""
    high, low = np.divmod(keys.fill_null(0).to_numpy(), 1 << HALF_BITS)
    return np.column_stack([high, np.where(keys.is_null().to_numpy(), -1, low)])


def _combine_int64(high: np.ndarray, low: np.ndarray) -> pa.Array:
    return pa.array(
        high.astype(np.int64) << HALF_BITS | low.astype(np.int64), mask=low < 0
    )
