"""Tests for statistics, metrics and clustering against NumPy and known values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.learning import metrics
from tallyforge.operators import statistics
from tallyforge.plans.helpdesk.embeddings import cluster_quality
from tests.support import get_data_dir


@pytest.mark.parametrize("second", ["2 * a + 1", "5.0"], ids=["collinear", "constant"])
def test_least_squares_returns_none_when_rank_deficient(wide_spark, second):
    df = wide_spark.range(50).selectExpr(
        "id / 7 AS a", f"{second} AS b", "sin(id) AS y"
    )
    assert statistics.least_squares(df, ["a", "b"], "y") is None


def test_undefined_pairwise_statistics_are_null(table):
    df = table(
        "a double, flat double, gone double",
        [(1.0, 4.0, None), (2.0, 4.0, math.nan), (4.0, 4.0, None)],
    )
    stats = {
        (row.feature, row.target): row
        for row in statistics.pairwise_relations(df, df.columns).collect()
    }
    assert (
        stats["a", "flat"].correlation,
        stats["a", "flat"].slope,
        stats["a", "flat"].intercept,
    ) == (None, 0, 4)
    assert stats["flat", "a"].slope is None and stats["a", "gone"][2:] == (
        0,
        None,
        None,
        None,
        None,
        None,
    )


def test_profile_and_histogram_with_at_most_one_finite_value(table):
    df = table("one double, none double", [(3.0, None), (math.inf, math.nan)])
    profile = {
        row.column_name: row
        for row in statistics.profile_numeric_columns(df, df.columns).collect()
    }
    assert (
        profile["one"].median,
        profile["one"].std_sample,
        profile["one"].std_population,
    ) == (3.0, None, 0.0)
    assert (
        profile["none"].finite_count,
        profile["none"].nan_count,
        profile["none"].mean,
    ) == (0, 1, None)
    assert statistics.distribution(df, "one", 30).collect() == []


def test_class_metrics_for_known_confusion_matrix(table):
    counts_df = table(
        "actual int, predicted int, rows long",
        [(0, 0, 838), (0, 1, 193), (1, 0, 123), (1, 1, 247)],
    )
    summary = metrics.summarise_classes(
        metrics.class_metrics(counts_df), F.col("label")
    ).first()
    assert summary[:4] == pytest.approx((0.7744, 0.5614, 0.6676, 0.6099), abs=5e-5)


def test_confusion_matrix_includes_zero_counts(table):
    counts_df = metrics.confusion_counts(
        table("actual string, predicted string", [("a", "b"), ("a", "b")])
    )
    assert sorted(metrics.confusion_matrix(counts_df).collect()) == [
        ("a", "a", 0),
        ("a", "b", 2),
        ("b", "a", 0),
        ("b", "b", 0),
    ]


def brute_force_silhouette(vectors, labels, power=1):
    scores = []
    for vector, label in zip(vectors, labels):
        distances = np.linalg.norm(vectors - vector, axis=1) ** power
        intra_dist = distances[labels == label].sum() / max(
            (labels == label).sum() - 1, 1
        )
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if (labels == label).sum() > 1
            else 0
        )
    return np.mean(scores)


def test_cluster_quality_matches_brute_force(spark):
    embeddings_pdf = pd.read_parquet(f"{get_data_dir('sf0.001')}/embeddings.parquet")
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    labels = embeddings_pdf.label.to_numpy()
    clusters = [vectors[labels == label] for label in set(labels)]
    stats = [
        (cluster.mean(0), np.linalg.norm(cluster - cluster.mean(0), axis=1).mean())
        for cluster in clusters
    ]
    davies_bouldin_ratios = [
        max((s + t) / np.linalg.norm(c - d) for d, t in stats if d is not c)
        for c, s in stats
    ]
    expected = (
        len(labels),
        len(clusters),
        np.mean(davies_bouldin_ratios),
        brute_force_silhouette(vectors, labels),
    )
    assert cluster_quality(spark, get_data_dir("sf0.001")).first() == pytest.approx(
        expected, abs=1e-6
    )


def test_confusion_matrix_supports_thousands_of_classes(spark):
    predictions_df = spark.range(2_100).selectExpr(
        "string(id) AS actual", "string(id - id % 2) AS predicted"
    )
    matrix_df = metrics.confusion_matrix(metrics.confusion_counts(predictions_df))
    assert matrix_df.agg(
        F.count("*"), F.sum("rows"), F.count_distinct("predicted")
    ).first() == (2_100**2, 2_100, 2_100)


def best_kmeans_inertia(vectors, k, n_init=60):
    """Return the lowest inertia across ``n_init`` randomly initialised k-means runs."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centroids = rng.choice(vectors, k, replace=False)
        for _ in range(25):
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    vectors[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)
