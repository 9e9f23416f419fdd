"""Tests for nearest-neighbour search and oversampling, using brute force as the reference."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyforge.operators import neighbours, oversampling
from tallyforge.operators.boxes import KDTree
from tallyforge.operators.neighbours import Search, nearest_neighbours, share_compared


@pytest.fixture
def points(table):
    return lambda matrix: table(
        "id long, vector array<double>", enumerate(np.asarray(matrix, float).tolist())
    )


def pairwise_distances(queries, corpus):
    return np.array([np.linalg.norm(corpus - query, axis=1) for query in queries])


def pivot_by_rank(hits, column):
    return hits.pivot(index="query_id", columns="rank", values=column).to_numpy()


@pytest.mark.parametrize("tile_rows", [4096, 64], ids=["scan", "cells"])
def test_search_is_exact_with_duplicate_points(points, tile_rows):
    corpus = np.random.default_rng(0).integers(0, 4, (300, 3)).astype(float)
    corpus[::3] = corpus[0]
    distances = pairwise_distances(corpus, corpus)
    np.fill_diagonal(distances, np.inf)
    hits = nearest_neighbours(
        points(corpus), points(corpus), Search(5, skip_self=True, tile_rows=tile_rows)
    ).toPandas()
    np.testing.assert_array_equal(
        pivot_by_rank(hits, "neighbour_id"), np.argsort(distances, kind="stable")[:, :5]
    )
    np.testing.assert_allclose(
        pivot_by_rank(hits, "distance"), np.sort(distances)[:, :5]
    )


@pytest.mark.parametrize(
    "metric, dimensions", [("distance", 2), ("distance", 64), ("dot", 3)]
)
def test_cell_pruning_preserves_exact_neighbours(points, metric, dimensions):
    corpus, queries = np.random.default_rng(4).normal(size=(2, 900, dimensions))
    distances = (
        -queries @ corpus.T if metric == "dot" else pairwise_distances(queries, corpus)
    )
    hits = nearest_neighbours(
        points(queries), points(corpus), Search(3, metric, tile_rows=50)
    ).toPandas()
    np.testing.assert_array_equal(
        pivot_by_rank(hits, "neighbour_id"), np.argsort(distances)[:, :3]
    )


def test_fraction_of_pairs_compared_decreases_with_corpus_size(points):
    rng = np.random.default_rng(5)
    customers = np.hstack([rng.normal(size=(4_000, 3)), rng.integers(0, 2, (4_000, 8))])
    config = Search(5, skip_self=True, tile_rows=512)
    frac_1k, frac_4k = (
        share_compared(points(customers[:200]), points(customers[:n]), config)
        for n in (1_000, 4_000)
    )
    assert frac_4k < 0.7 * frac_1k


def test_queries_probe_few_cells(points):
    corpus, queries = np.random.default_rng(6).normal(size=(2, 3_000, 2))
    config = Search(3, tile_rows=64)
    index = neighbours._CellIndex.of(points(corpus), config)
    initial_probes = index.home_visits(points(queries))
    extra_probes = index.further_visits(
        initial_probes, neighbours._top_k_hits(index.hits_of(initial_probes), config)
    )
    assert (
        initial_probes.count() == len(queries)
        and 0 < extra_probes.count() < len(queries) / 2
    )


@pytest.mark.parametrize(
    "metric, decimals", [("distance", None), ("distance", 0), ("dot", 0)]
)
def test_breaks_ties_by_smallest_id_across_boxes_and_cells(points, metric, decimals):
    rng = np.random.default_rng(7)
    corpus = rng.integers(0, 7, (3_000, 4)).astype(float)
    queries = rng.integers(-3, 10, (400, 4)).astype(float)
    distances = (
        -queries @ corpus.T if metric == "dot" else pairwise_distances(queries, corpus)
    )
    distances = distances if decimals is None else distances.round(decimals)
    hits = nearest_neighbours(
        points(queries), points(corpus), Search(7, metric, decimals, tile_rows=200)
    ).toPandas()
    np.testing.assert_array_equal(
        pivot_by_rank(hits, "neighbour_id"), np.argsort(distances, kind="stable")[:, :7]
    )


@pytest.mark.parametrize("tile_rows", [4096, 16])
def test_hits_include_passthrough_columns(wide_spark, tile_rows):
    points_df = wide_spark.range(100).selectExpr(
        "id", "array(double(id * id)) AS vector", "array(id, -id) AS note"
    )
    hits = nearest_neighbours(
        points_df, points_df, Search(1, tile_rows=tile_rows)
    ).collect()
    assert sorted((hit.query_id, hit.note) for hit in hits) == [
        (i, [i, -i]) for i in range(100)
    ]


def test_handles_fewer_than_k_points_and_empty_inputs(points):
    assert (
        len(
            nearest_neighbours(
                points([[0, 0]]), points([[1, 1], [2, 2]]), Search(7)
            ).collect()
        )
        == 2
    )
    assert nearest_neighbours(points([[0, 0]]), points([]), Search(7)).collect() == []
    assert nearest_neighbours(points([]), points([[0, 0]]), Search(7)).collect() == []


def test_oversampling_distributes_small_class_across_partitions(points):
    oversampled_df = oversampling.repeat(points([[0], [1]]), size=2, wanted=50_001)
    assert sorted(oversampled_df.toPandas().synthetic_no) == list(range(1, 50_002))
    assert oversampled_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_cell_lookup_takes_far_fewer_steps_than_cell_count(monkeypatch):
    corpus = np.random.default_rng(8).normal(size=(8_192, 2)).round(2)
    tree = KDTree.of(corpus, 8)
    queries = corpus[:2_000]
    config = Search(3)
    rows_by_cell = dict(tree.homes(corpus))
    cell_ids = np.empty(len(corpus), np.int64)
    for cell, rows in rows_by_cell.items():
        cell_ids[rows] = cell
    bounds = (
        np.array([agg(corpus[rows], axis=0) for rows in rows_by_cell.values()])
        for agg in (np.min, np.max)
    )
    boxes = tree.boxes(np.array(list(rows_by_cell)), *bounds)
    radii = np.repeat([np.inf, 0.1], [100, 1_900])
    probes = tree.visits(
        len(queries), boxes, neighbours._DistanceBounds(queries, radii, config).enter
    )
    expected = sorted(
        (cell, row) for cell, rows in probes for row in rows if cell != cell_ids[row]
    )
    batch_sizes = []
    original_enter = neighbours._DistanceBounds.enter

    def counting_enter(self, rows, low, high):
        batch_sizes.append(len(rows))
        return original_enter(self, rows, low, high)

    monkeypatch.setattr(neighbours._DistanceBounds, "enter", counting_enter)
    batch = pa.record_batch(
        {"vector": queries.tolist(), "_reach": radii, "_home": cell_ids[: len(queries)]}
    )
    actual = list(
        neighbours._cells_within_radius(
            SimpleNamespace(value=tree), SimpleNamespace(value=boxes), config, batch
        )
    )
    assert len(batch_sizes) < len(rows_by_cell) / 10 and max(batch_sizes) < len(
        expected
    )
    assert (
        sorted(pair for cells, rows in actual for pair in zip(cells, rows)) == expected
    )
    np.testing.assert_array_equal(tree.leaves(corpus), cell_ids)
