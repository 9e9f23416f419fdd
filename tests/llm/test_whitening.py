"""Tests for distributed whitening against a single-machine NumPy reference."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from tallyforge.llm import block_rows, jobs
from tallyforge.llm.whitening import fit_whitening, identity_error
from tests.llm.corpora import add_conflicting_columns
from tests.support import get_data_dir

VECTOR_SCHEMA = "vec_id long, vector array<double>"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def reference_whitening(vectors, num_components):
    """Return the whitened rows and explained variance ratios, using an SVD of the distinct rows."""
    distinct = np.unique(vectors, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    whitened = (
        (vectors - distinct.mean(axis=0))
        @ axes.T
        / singular_values
        * math.sqrt(len(distinct))
    )
    return (
        whitened[:, :num_components],
        (singular_values**2 / (singular_values**2).sum())[:num_components],
    )


def test_multi_panel_whitening_matches_reference_and_multiplies_in_parallel(
    table, monkeypatch
):
    for name, value in {
        "BLOCK_VALUES": 120,
        "BLOCKS_PER_TASK": 2,
        "BLOCKS_PER_PANEL": 20,
    }.items():
        monkeypatch.setattr(block_rows, name, value)
    nonempty_partition_counts = []
    original_multiply = BlockMatrix.multiply

    def multiply_spy(left, right):
        product = original_multiply(left, right)
        nonempty_partition_counts.append(
            block_rows._extract_blocks(product)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
        return product

    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    rng = np.random.default_rng(0)
    # Use a large offset, at which a scatter matrix of uncentred rows would lose all precision.
    vectors = 1e8 + rng.normal(size=(450, 5)) @ rng.normal(size=(5, 5))
    vectors[::3] = vectors[0]
    df = table(VECTOR_SCHEMA, enumerate(vectors.tolist())).repartition(4)
    whitening = fit_whitening(df)
    actual = whitening.project(df).toPandas().sort_values("vec_id")
    expected, explained_ratios = reference_whitening(vectors, 5)
    assert (
        actual.vec_id.tolist() == list(range(450))
        and len(nonempty_partition_counts) > 2
        and min(nonempty_partition_counts) >= 4
    )
    np.testing.assert_allclose(np.stack(actual.whitened), expected, atol=1e-4)
    np.testing.assert_allclose(whitening.explained, explained_ratios, rtol=1e-6)


def test_drops_invalid_vectors_and_preserves_edge_case_keys(table):
    collinear_rows = [
        (None, [0.0, 0.0]),
        (-(2**63), [3.0, 4.0]),
        (2**63 - 1, [3.0, 4.0]),
        (-1, [0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 100_000,
    ]
    df = add_conflicting_columns(
        table(
            VECTOR_SCHEMA,
            [*collinear_rows, collinear_rows[-1], *enumerate(invalid_vectors)],
        )
    )
    whitening = fit_whitening(df, components=2)
    assert (whitening.size, whitening.sums, whitening.explained) == (
        2,
        (3.0, 4.0),
        [pytest.approx(1.0)],
    )
    actual = [
        (key, round(value, 9)) for key, (value,) in whitening.project(df).collect()
    ]
    expected = [(None, -1.0), (-(2**63), 1.0), (2**63 - 1, 1.0), (-1, -1.0), (-1, -1.0)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_identity_error_is_max_elementwise_deviation(table):
    df = table("whitened array<double>", [([1.0, 7.0],), ([-1.0, 3.0],)])
    assert identity_error(df) == pytest.approx(3.0)


def run_whitening_job(spark, table, data_dir, rows):
    table(EMBEDDING_SCHEMA, rows).write.parquet(f"{data_dir}/embeddings.parquet")
    return jobs.whitened_embeddings(spark, data_dir)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)]],
    ids=["empty", "one vector"],
)
def test_zero_variance_returns_no_components(spark, table, folder, rows):
    assert run_whitening_job(spark, table, folder, rows).collect() == []


def test_whitens_tied_variances_and_returns_null_deviation_on_overflow(
    spark, table, folder
):
    corners = [[x * 2.0**40, y * 2.0**40] for x in (-1, 1) for y in (-1, 1)]
    actual = run_whitening_job(spark, table, folder, enumerate(corners)).toPandas()
    assert (
        len(actual) == 8
        and actual.deviation.isna().all()
        and (actual.identity_error < 1e-9).all()
    )
    np.testing.assert_allclose(actual.explained, 0.5)


def test_job_matches_reference(spark, table, folder):
    embeddings = np.stack(
        pd.read_parquet(f"{get_data_dir('sf0.001')}/embeddings.parquet").embedding
    )
    embeddings[::3] = embeddings[0]
    result_df = run_whitening_job(
        spark,
        table,
        folder,
        [*enumerate(embeddings.tolist()), (-1, None), (-2, [math.nan] * 64)],
    )
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    actual = result_df.toPandas().pivot(index="vec_id", columns="component")
    quantized = np.floor(256 * embeddings.astype(float)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    whitened, explained_ratios = reference_whitening(quantized, 4)
    assert (actual.n == len(distinct)).all(axis=None) and (
        actual.identity_error < 1e-9
    ).all(axis=None)
    assert (
        actual.deviation[4].tolist()
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    np.testing.assert_allclose(actual.whitened, whitened, atol=1e-8)
    np.testing.assert_allclose(
        actual.explained, np.tile(explained_ratios, (len(quantized), 1))
    )
