"""Tests for the persisted vector index and the jobs that use it, checked against brute-force search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tallyforge import cli
from tallyforge.operators import vector_index
from tallyforge.operators.centres import train_centroids
from tallyforge.operators.vector_index import VectorIndex
from tallyforge.plans.helpdesk import embeddings, semantic_search
from tallyforge.sources.store import read_published
from tallyforge.sources.tables import create_small_dataframe
from tests.support import get_data_dir
from tests.test_neighbours import pivot_by_rank, pairwise_distances

POINT_SCHEMA = "id long, vector array<double>"


def points(spark, matrix, first_id=0):
    return create_small_dataframe(
        spark, enumerate(np.asarray(matrix, float).tolist(), first_id), POINT_SCHEMA
    )


def compute_recall(hits, exact_distances):
    """Return the fraction of hits whose distance matches the exact neighbour at that rank.

    Also assert that each query's hits are unique, sorted by distance and report the correct distance.
    """
    neighbour_ids = pivot_by_rank(hits, "neighbour_id")
    distances = pivot_by_rank(hits, "distance")
    np.testing.assert_allclose(
        distances, np.take_along_axis(exact_distances, neighbour_ids, axis=1)
    )
    assert (
        not hits.duplicated(["query_id", "neighbour_id"]).any()
        and (np.diff(distances) >= 0).all()
    )
    return np.isclose(
        distances, np.sort(exact_distances)[:, : neighbour_ids.shape[1]]
    ).mean()


def test_tuned_recall_holds_on_unseen_queries_and_scan_fraction_falls_with_index_size(
    spark, folder
):
    rng, scan_fractions = np.random.default_rng(1), []
    tuning_queries, queries = rng.normal(size=(2, 600, 12))
    for size in (1_000, 16_000):
        vectors = rng.normal(size=(size, 12))
        VectorIndex.build(points(spark, vectors), folder).tune(
            points(spark, tuning_queries), count=7, recall=0.95
        )
        result = VectorIndex.load(spark, folder).search(points(spark, queries), count=7)
        assert (
            compute_recall(result.hits.toPandas(), pairwise_distances(queries, vectors))
            > 0.9
        )
        scan_fractions.append(result.share_compared)
    assert scan_fractions[1] < 0.6 * scan_fractions[0] < 0.3


def test_probing_all_cells_is_exact_with_duplicates_incremental_loads_and_split_tiles(
    wide_spark, folder, monkeypatch
):
    monkeypatch.setattr(vector_index, "TILE_ROWS", 8)
    vectors = 1e6 + np.random.default_rng(2).normal(size=(450, 64))
    vectors[::3] = vectors[0]
    points_df = points(wide_spark, vectors).selectExpr("*", "array(id, -id) AS note")
    index = VectorIndex.build(points_df.where("id < 50"), folder)
    first_load = index.loads.published()
    index.add(points_df.where("id >= 50"))
    assert first_load.items() < index.loads.published().items()
    hits = (
        VectorIndex.load(wide_spark, folder)
        .search(points_df, count=5, skip_self=True)
        .hits.toPandas()
    )
    exact_distances = pairwise_distances(vectors, vectors) + np.diag(
        [np.inf] * len(vectors)
    )
    np.testing.assert_array_equal(
        pivot_by_rank(hits, "neighbour_id"),
        np.argsort(exact_distances, kind="stable")[:, :5],
    )
    assert (
        compute_recall(hits, exact_distances) == 1
        and (hits.note.str[1] == -hits.neighbour_id).all()
    )


def test_centroids_match_mllib_without_calling_kmeans_fit(spark, monkeypatch):
    df = points(spark, np.random.default_rng(3).normal(size=(600, 16)))
    sorted_df = (
        df.repartition(1)
        .sortWithinPartitions("vector")
        .select(array_to_vector("vector").alias("features"))
    )
    expected = (
        KMeans(k=30, initMode="random", maxIter=4, seed=7)
        .fit(sorted_df)
        .clusterCenters()
    )
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda *args: pytest.fail("The centres were trained pair by pair"),
    )
    np.testing.assert_allclose(train_centroids(df, 600, 30, passes=4, seed=7), expected)


@pytest.fixture
def tile_visits(spark, folder, monkeypatch):
    """Return the probe count per tile for 512 exhaustive queries over 512 points, using 16-row tiles."""
    monkeypatch.setattr(vector_index, "TILE_ROWS", 16)
    original_paired_tiles = vector_index.paired_tiles
    probe_counts = []

    def spy_paired_tiles(*args, **kwargs):
        tiles = original_paired_tiles(*args, **kwargs)
        counts_df = tiles.applyInArrow(
            lambda probes, candidates: pa.table({"visits": [len(probes)]}),
            "visits long",
        )
        probe_counts.extend(row.visits for row in counts_df.collect())
        return tiles

    monkeypatch.setattr(vector_index, "paired_tiles", spy_paired_tiles)
    df = points(spark, np.random.default_rng(4).normal(size=(512, 4)))
    assert (
        VectorIndex.build(df, folder)
        .search(df, 1)
        .hits.where("query_id = neighbour_id")
        .count()
        == 512
    )
    return probe_counts


def test_probes_per_tile_are_bounded(tile_visits):
    assert max(tile_visits) < 64


def test_query_replication_across_tiles_is_bounded(tile_visits):
    assert sum(tile_visits) <= 6 * 512


def test_search_probes_more_cells_when_there_are_too_few_candidates(spark, folder):
    points_df = points(spark, np.arange(40)[:, None])
    index = VectorIndex.build(points_df, folder)
    assert index.tune(points_df, count=1, recall=0.9).probes == 1
    hits = index.search(points(spark, [[-3.0]]), count=15).hits.collect()
    assert sorted(hit.neighbour_id for hit in hits) == list(range(15))


def test_cli_builds_empty_index_then_adds_and_searches(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "_session", lambda args: spark)
    for name, matrix in {"none": [], "two": [[0, 0], [3, 4]]}.items():
        points(spark, matrix).write.parquet(f"{folder}/{name}")

    def run_cli(action, dataset, *args):
        cli.main(
            [
                "index",
                action,
                "--index-dir",
                f"{folder}/index",
                "--vectors",
                f"{folder}/{dataset}",
                *args,
            ]
        )

    with pytest.raises(SystemExit):
        run_cli("add", "two")
    assert "No vector index" in capsys.readouterr().err
    run_cli("build", "none")
    run_cli("add", "two")
    run_cli("search", "two", "--destination", f"{folder}/hits")
    assert pivot_by_rank(pd.read_parquet(f"{folder}/hits"), "distance").tolist() == [
        [0, 5],
        [0, 5],
    ]


@pytest.fixture(scope="module")
def stored_distances():
    embeddings_pdf = pd.read_parquet(
        f"{get_data_dir('sf0.1')}/embeddings.parquet"
    ).sort_values("vec_id")
    assert embeddings_pdf.vec_id.tolist() == list(range(len(embeddings_pdf)))
    return pairwise_distances(*[np.stack(embeddings_pdf.embedding).astype(float)] * 2)


def test_approximate_neighbour_search_has_high_recall(spark, folder, stored_distances):
    hits = embeddings.vector_neighbours_approx(
        spark, get_data_dir("sf0.1"), folder
    ).toPandas()
    distances_excluding_self = stored_distances + np.diag(
        [np.inf] * len(stored_distances)
    )
    assert (
        compute_recall(
            hits.rename(columns={"vec_id": "query_id"}), distances_excluding_self
        )
        > 0.9
    )
    assert (
        read_published(spark, f"{folder}/reports", "searches").first().share_compared
        < 0.7
    )


def test_incremental_load_finds_neighbours_in_earlier_loads(
    spark, folder, stored_distances
):
    result_df = embeddings.vector_store_updates(spark, get_data_dir("sf0.1"), folder)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,load_no:int,rank:int,neighbour_id:bigint,distance:double>"
    )
    hits = result_df.toPandas().rename(columns={"vec_id": "query_id"})
    load_size = len(stored_distances) // 4
    assert (
        len(hits) == 3 * 3 * load_size
        and (hits.load_no == hits.query_id // load_size + 1).all()
    )
    for load_no, load_hits in hits.groupby("load_no"):
        offset = (load_no - 1) * load_size
        assert (
            compute_recall(
                load_hits, stored_distances[offset : offset + load_size, :offset]
            )
            > 0.9
        )


def test_semantic_search_tuned_to_full_recall_equals_brute_force(spark, folder):
    hits = semantic_search.semantic_text_search(
        spark, get_data_dir("sf0.001"), folder, recall=1.0
    ).toPandas()
    documents = semantic_search.knowledge_base(
        spark, get_data_dir("sf0.001")
    ).toPandas()
    assert set(hits.collection) == set(semantic_search.COLLECTIONS)

    def encode_normalised(texts):
        vectors = semantic_search.spelling_encoder()(list(texts))
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30
        )

    document_vectors = encode_normalised(documents.text)
    for (query, collection), query_hits in hits.sort_values("rank").groupby(
        ["query", "collection"]
    ):
        similarities = (
            document_vectors[documents.collection == collection]
            @ encode_normalised([query])[0]
        )
        np.testing.assert_allclose(
            query_hits.similarity, np.sort(similarities)[::-1][:3], atol=1e-5
        )
