"""Tests for nearest-neighbour search and oversampling on sparse vectors, using a dense brute-force reference."""

import re

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from tallyforge.learning.balancing import build_classification_set
from tallyforge.learning.tasks import Oversampling
from tallyforge.operators import sparse_vectors
from tallyforge.operators.sparse_vectors import sparse_nearest_neighbours
from tallyforge.plans.content.spam_balancing import spam_text_balancing
from tallyforge.sources.store import read_published
from tests.support import physical_plan
from tests.test_neighbours import pivot_by_rank, pairwise_distances

VECTOR_SCHEMA = "id long, vector array<struct<term: int, weight: double>>"


def test_neighbours_of_unnormalised_vectors_match_brute_force(table):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (300, 40)) * (
        rng.random((300, 40)) < 1 / np.arange(2, 42)
    )
    dense[::3], dense[[4, 5]] = dense[1], 0
    rows = [
        [(int(term), float(row[term])) for term in np.flatnonzero(row)] for row in dense
    ]
    vectors_df = table(VECTOR_SCHEMA, enumerate(rows))
    knn_pdf = sparse_nearest_neighbours(vectors_df, vectors_df, 5).toPandas()
    distances = pairwise_distances(dense, dense) + np.diag([np.inf] * len(dense))
    np.testing.assert_array_equal(
        pivot_by_rank(knn_pdf, "neighbour_id"),
        np.argsort(distances, kind="stable")[:, :5],
    )
    np.testing.assert_allclose(
        pivot_by_rank(knn_pdf, "distance"), np.sort(distances)[:, :5]
    )


def test_tiled_search_finds_exact_neighbours_without_term_join(
    table, stored_plans, monkeypatch
):
    monkeypatch.setattr(sparse_vectors, "MOST_TILE_ROWS", 60, raising=False)
    rng = np.random.default_rng(1)
    dense = rng.random((250, 80)) * (rng.random((250, 80)) < 3 / np.arange(3, 83))
    rows = [
        [(int(term), float(row[term])) for term in np.flatnonzero(row)] for row in dense
    ]
    vectors_df = table(VECTOR_SCHEMA, enumerate(rows))
    knn_df = sparse_nearest_neighbours(vectors_df, vectors_df, 5)
    assert not re.search(
        r"Join \[term#", "".join([physical_plan(knn_df), *stored_plans])
    )
    distances = pairwise_distances(dense, dense) + np.diag([np.inf] * len(dense))
    np.testing.assert_array_equal(
        pivot_by_rank(knn_df.toPandas(), "neighbour_id"), np.argsort(distances)[:, :5]
    )


def test_rejects_negative_weights(table):
    vectors_df = table(VECTOR_SCHEMA, [(1, [(0, -1.0)])])
    with pytest.raises(ValueError, match="negative"):
        sparse_nearest_neighbours(vectors_df, vectors_df, 1)


def test_oversamples_training_set_with_one_billion_features(spark):
    dim = 10**9
    minority_rows = [
        (0, 1.0, SparseVector(dim, {7: 1.0})),
        (1, 1.0, SparseVector(dim, {dim - 1: 1.0})),
    ]
    majority_rows = [
        (row_id, 0.0, SparseVector(dim, {row_id: 1.0})) for row_id in range(2, 10)
    ]
    df = spark.createDataFrame(
        minority_rows + majority_rows, ["id", "label", "features"]
    )
    df = df.withMetadata("features", {"ml_attr": {"num_attrs": dim}})
    resampled = (
        build_classification_set(df, {0: 8, 1: 2}, Oversampling(sparse=True))
        .rows.where("label = 1")
        .collect()
    )
    synthetic = [row.features for row in resampled if row.id not in (0, 1)]
    assert len(synthetic) == 6 and all(
        vec.size == dim and list(vec.indices) == [7, dim - 1] for vec in synthetic
    )
    np.testing.assert_allclose([vec.values.sum() for vec in synthetic], 1)


def test_single_sample_class_is_not_oversampled(spark, table, folder):
    # These emails are synthetic test data.
    emails = [
        (1, "win prizes", " spam"),
        (2, "see you", "ham"),
        (3, "call me", "ham"),
        (4, "", "spam"),
    ]
    df = table("message_id long, body string, spam_label string", emails).selectExpr(
        "*", "'email' AS channel"
    )
    df.write.parquet(f"{folder}/messages.parquet")
    assert spam_text_balancing(spark, folder, f"{folder}/out").collect() == []
    assert sorted(read_published(spark, f"{folder}/out", "class_counts").collect()) == [
        ("ham", 2, 2),
        ("spam", 1, 1),
    ]
