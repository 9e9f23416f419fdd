"""Partition a vector space into k-means cells, so that a nearest-neighbour search can prune most of them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.hashing import uniform
from tallyforge.operators.matrices import as_list_array, as_matrix
from tallyforge.workspace import materialize

# Centroids are trained on a random sample of about this many vectors per cell.
SAMPLE_ROWS_PER_CELL = 40
DISTANCES_PER_TRAINING_TASK = 1 << 23
DISTANCES_PER_PRODUCT = 1 << 21
# Training stops early once no centroid moves farther than this.
TOLERANCE = 1e-4


def train_centroids(
    points: DataFrame, n_points: int, n_cells: int, passes: int, seed: int
) -> np.ndarray:
    """Train up to ``n_cells`` k-means centroids on ``n_points`` rows (at least one) with an ``id`` and a ``vector``.

    MLlib only initializes the centroids. Its iterations compute one distance at a time, which is too slow for
    thousands of centroids, so tasks assign their rows using matrix products and Spark aggregates the per-cell sums.
    """
    if n_cells < 2:
        return as_matrix(points.select("vector").limit(1).toArrow()["vector"])
    sample_size = min(n_points, n_cells * SAMPLE_ROWS_PER_CELL)
    sample = (
        points.filter(uniform("cells", seed, "id") * n_points < sample_size)
        .select("vector")
        .distinct()
    )
    # Partitioning and sort order depend only on the vectors, so training is deterministic.
    n_partitions = math.ceil(sample_size * n_cells / DISTANCES_PER_TRAINING_TASK)
    sorted_df = materialize(
        sample.repartition(n_partitions, "vector").sortWithinPartitions("vector")
    )
    init_model = KMeans.train(
        sorted_df.rdd.map(lambda row: row[0]),
        n_cells,
        0,
        initializationMode="random",
        seed=seed,
    )
    centroids = np.array(init_model.clusterCenters)
    train_df = sorted_df.coalesce(points.sparkSession.sparkContext.defaultParallelism)
    for _ in range(passes):
        centroids, prev_centroids = _update_centroids(train_df, centroids), centroids
        if np.linalg.norm(centroids - prev_centroids, axis=1).max() <= TOLERANCE:
            break
    return centroids


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its assigned vectors. Centroids of empty cells are unchanged."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)
    partial_sums = sample.mapInArrow(
        partial(_cell_sums, centroids_bc), "cell long, size long, total array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total")
    cell_stats = (
        partial_sums.groupBy("cell").agg(F.sum("size").alias("size"), total).toArrow()
    )
    centroids_bc.destroy()
    updated = centroids.copy()
    updated[cell_stats["cell"].to_numpy()] = (
        as_matrix(cell_stats["total"]) / cell_stats["size"].to_numpy()[:, None]
    )
    return updated


def _cell_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = shared.value
    totals = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunk_size = max(DISTANCES_PER_PRODUCT // len(centroids), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        vectors = as_matrix(chunk["vector"])
        scores = vectors @ centroids.T
        scores -= half_sq_norms
        cell_ids = scores.argmax(axis=1)
        np.add.at(totals, cell_ids, vectors)
        np.add.at(sizes, cell_ids, 1)
    non_empty = np.flatnonzero(sizes)
    yield pa.record_batch(
        {
            "cell": non_empty,
            "size": sizes[non_empty],
            "total": as_list_array(totals[non_empty]),
        }
    )
