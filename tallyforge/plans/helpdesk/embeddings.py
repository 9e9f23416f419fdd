"""Vector search and cluster evaluation over precomputed embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.arrays import is_complete_vector
from tallyforge.functions.numeric import quotient
from tallyforge.learning.clustering import centroids, davies_bouldin
from tallyforge.learning.silhouette import silhouettes
from tallyforge.operators.neighbours import Search, nearest_neighbours
from tallyforge.operators.ordering import number_rows
from tallyforge.operators.vector_index import VectorIndex
from tallyforge.parallel import run_concurrently
from tallyforge.sources.store import publish_tables
from tallyforge.sources.tables import read_table, create_small_dataframe, union_all
from tallyforge.workspace import materialize, resolve_output_dir

DIMENSIONS = 64
SCORE_DECIMALS = 6
NUM_NEIGHBOURS = 5
LOADS, NEAR_STORED = 4, 3
TARGET_RECALL = 0.92
SEARCH_REPORT_SCHEMA = (
    "load_no int, probes int, sample_recall double, share_compared double"
)
# This sample size gives a standard error of 0.003 even if the silhouette scores have a standard deviation of 0.3.
SILHOUETTE_ANCHORS = 10_000


def load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete embeddings as ``id``, ``vector`` (double precision) and ``label``."""
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_complete_vector("embedding", DIMENSIONS)
    )
    vector = F.col("embedding").cast("array<double>").alias("vector")
    return materialize(valid_df.select(F.col("vec_id").alias("id"), vector, "label"))


@job
def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact search for each label centroid's top three embeddings by dot product and five nearest by distance.

    The score is the dot product, or 1 minus the distance.
    """
    vectors = load_vectors(spark, data_dir)
    queries = materialize(
        centroids(vectors.dropna(), "label", DIMENSIONS).withColumnRenamed(
            "label", "id"
        )
    )

    def search_top_k(metric: str, k: int, score_offset: int) -> DataFrame:
        hits = nearest_neighbours(
            queries, vectors.drop("label"), Search(k, metric, SCORE_DECIMALS)
        )
        return hits.select(
            F.col("query_id").alias("query_label"),
            F.lit(metric).alias("metric"),
            "rank",
            F.col("neighbour_id").alias("vec_id"),
            F.round(score_offset - F.col("distance"), SCORE_DECIMALS).alias("score"),
        )

    return union_all(
        run_concurrently(
            spark,
            [lambda: search_top_k("dot", 3, 0), lambda: search_top_k("distance", 5, 1)],
        )
    )


@job
def vector_neighbours_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all vectors and find five approximate nearest neighbours for each, about 90% of them correct for their rank.

    The ``searches`` report records the measured recall and the fraction of all pairs compared.
    """
    root = resolve_output_dir(spark, "vector_neighbours_approx", output_dir)
    vectors = load_vectors(spark, data_dir).drop("label")
    index = VectorIndex.build(vectors, f"{root}/index")
    tuning = index.tune(vectors, NUM_NEIGHBOURS, TARGET_RECALL, skip_self=True)
    results = index.search(vectors, NUM_NEIGHBOURS, skip_self=True)
    report = [(1, tuning.probes, tuning.sample_recall, results.share_compared)]
    publish_tables(
        spark,
        f"{root}/reports",
        {"searches": create_small_dataframe(spark, report, SEARCH_REPORT_SCHEMA)},
    )
    return results.hits.selectExpr(
        "query_id AS vec_id", "rank", "neighbour_id", "distance"
    )


@job
def vector_store_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index vectors in four batches by ascending ID, finding each one's three nearest indexed vectors before insertion.

    The first batch rebuilds the index. Data may drift, so the probe count is retuned on a sample of each later batch.
    """
    root = resolve_output_dir(spark, "vector_store_updates", output_dir)
    numbered_df = number_rows(
        load_vectors(spark, data_dir).drop("label"), ["id"], size="size"
    )
    batch_expr = quotient(LOADS * (F.col("position") - 1), "size") + 1
    first_batch, *later_batches = (
        numbered_df.filter(batch_expr == i + 1).select("id", "vector")
        for i in range(LOADS)
    )
    VectorIndex.build(first_batch, f"{root}/index")
    batch_hits, report = [], []
    for batch_no, batch in enumerate(map(materialize, later_batches), 2):
        index = VectorIndex.load(spark, f"{root}/index")
        tuning = index.tune(batch, NEAR_STORED, TARGET_RECALL)
        results = index.search(batch, NEAR_STORED)
        index.add(batch)
        batch_hits.append(results.hits.withColumn("load_no", F.lit(batch_no)))
        report.append(
            (batch_no, tuning.probes, tuning.sample_recall, results.share_compared)
        )
    publish_tables(
        spark,
        f"{root}/reports",
        {"searches": create_small_dataframe(spark, report, SEARCH_REPORT_SCHEMA)},
    )
    return union_all(batch_hits).selectExpr(
        "query_id AS vec_id", "load_no", "rank", "neighbour_id", "distance"
    )


@job
def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the embedding labels as clusters, using the exact Davies-Bouldin index and estimated silhouette score."""
    points = (
        load_vectors(spark, data_dir).dropna().withColumnRenamed("label", "cluster")
    )
    counts, davies_bouldin_index, silhouette_scores = run_concurrently(
        spark,
        [
            points.agg(F.count("*"), F.count_distinct("cluster")).first,
            lambda: davies_bouldin(points, DIMENSIONS),
            lambda: silhouettes(
                points.withColumn("clusters", F.array("cluster")), SILHOUETTE_ANCHORS
            ),
        ],
    )
    summary = (
        *counts,
        davies_bouldin_index,
        silhouette_scores[0] if silhouette_scores else None,
    )
    return create_small_dataframe(
        spark,
        [summary],
        "points long, clusters long, davies_bouldin double, silhouette double",
    )
