"""Connected components of an edge list, computed by alternating large-star steps and partition-local merges.

The large-star step is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Merging the edges
within each partition replaces their small-star step and makes at least as much progress.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.joins import salted_join
from tallyforge.workspace import materialize_as_parquet

EDGE_SCHEMA = "node long, root long"
EDGES_PER_MERGE = 1_000_000
ROWS_PER_TASK = 500_000


def estimate_task_count(df: DataFrame, copies: int = 1) -> int:
    """Estimate the task count for a materialized table of narrow numeric rows, each replicated ``copies`` times.

    The shuffle partition count is tuned for text. For narrow rows, the overhead of one file and one Python call per
    shuffle partition would exceed the cost of processing the data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() * copies / ROWS_PER_TASK))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its component, as ``root``. Roots themselves get no row.

    ``edges`` has the same two columns. Edge direction is ignored and duplicates are allowed.
    """
    edges = materialize_as_parquet(
        edges.select("node", "root").mapInArrow(_merge_partition_edges, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        relinked = salted_join(edges, min_roots, ["root"], spread_by=["node"])
        relinked = relinked.select("node", F.coalesce("above", "root").alias("root"))
        by_node = relinked.repartition("node").distinct().sortWithinPartitions("node")
        edges = materialize_as_parquet(
            by_node.coalesce(estimate_task_count(edges)).mapInArrow(
                _merge_partition_edges, EDGE_SCHEMA
            )
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and never appears as a ``root``."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("is_node") == 1) & (F.col("uses") > 1)).isEmpty()


def _merge_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= EDGES_PER_MERGE:
            yield _merged(buffered)
            buffered = []
    if buffered:
        yield _merged(buffered)


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest: one edge from each non-root id to the smallest id in its component."""
    ids, indices = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    src, dst = np.split(indices, 2)
    root = np.arange(len(ids))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src][roots_differ]
        dst = root[dst][roots_differ]
    is_non_root = root != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_non_root], "root": ids[root[is_non_root]]})
