"""Exact k-nearest-neighbour joins between two tables of vectors. See ``vector_index`` for approximate search.

A k-d tree, fitted on a bounded sample, partitions the points into cells of several thousand rows. Each query first
searches its home cell (the one containing it), then every cell whose bounding box lies within the distance of its k-th
hit there. Both phases traverse the tree, so no row is compared with every cell. The sample affects only the execution
plan, not the results.

Each task partitions its tile of points into small leaves in the same way, compares each leaf with the queries in range
using a matrix product, and emits only the top k hits per query, which Spark then merges. Small query sets are broadcast
instead, with identical results. Bounding-box pruning is ineffective with dozens of independent dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.hashing import DEFAULT_SEED, hash_bucket, uniform
from tallyforge.operators.boxes import KDTree
from tallyforge.operators.matrices import as_matrix
from tallyforge.operators.ordering import top_rows
from tallyforge.sources.tables import spread, union_all
from tallyforge.workspace import materialize

TILE_ROWS = 4096
TILES_PER_CELL = 4
SAMPLE_ROWS_PER_CELL = 64
MAX_SAMPLE_VALUES = 1 << 23
LEAF_SIZE = 192
QUERIES_PER_TRAVERSAL = 1 << 14
DISTANCES_PER_PRODUCT = 1 << 18
DISTANCES_PER_BATCH = 1 << 21
TILE_COLUMNS = ("_cell", "_stretch", "_slice")


@dataclass(frozen=True)
class Search:
    """Parameters for a nearest-neighbour search.

    ``metric`` is ``distance`` (Euclidean) or ``dot``, which reports the negated dot product as ``distance``. If
    ``decimals`` is set, distances are rounded before ranking. ``skip_self`` excludes the point with the same id
    as the query.
    """

    count: int
    metric: str = "distance"
    decimals: int | None = None
    skip_self: bool = False
    tile_rows: int = TILE_ROWS
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.metric not in ("distance", "dot"):
            raise ValueError(f"The metric is 'distance' or 'dot', not {self.metric!r}")
        if not 0 < self.count < self.tile_rows:
            raise ValueError(
                f"The number of neighbours must lie between 1 and {self.tile_rows - 1}"
            )


def nearest_neighbours(
    queries: DataFrame, points: DataFrame, search: Search
) -> DataFrame:
    """Return each query's nearest points as ``query_id``, ``rank``, ``distance`` and ``neighbour_id``.

    Both inputs must have a unique ``id`` and a ``vector`` of finite doubles, and are read more than once. Any other
    columns in ``points`` are passed through with each hit. Ties are broken by ascending id.
    """
    queries = queries.select("id", "vector")
    if queries.count() <= search.tile_rows or points.isEmpty():
        return _top_k_hits(_scan_points(queries, points, search), search)

    index = _CellIndex.of(points, search)
    home_visits = index.home_visits(queries)
    home_hits = materialize(_top_k_hits(index.hits_of(home_visits), search))
    if not index.tree.value.cuts:
        return home_hits
    further_hits = index.hits_of(index.further_visits(home_visits, home_hits))
    return _top_k_hits(home_hits.drop("rank").unionByName(further_hits), search)


def share_compared(queries: DataFrame, points: DataFrame, search: Search) -> float:
    """Return the fraction of query-point pairs that the indexed search compares. Both inputs must be non-empty.

    Run this on a few representative queries to decide whether exact search is affordable or a ``vector_index``
    is needed.
    """
    queries = queries.select("id", "vector")
    index = _CellIndex.of(points, search)
    home_visits = index.home_visits(queries)
    further_visits = index.further_visits(
        home_visits, materialize(_top_k_hits(index.hits_of(home_visits), search))
    )
    pair_counts = (
        index.tiles(visits).applyInArrow(
            lambda left, right: _count_pairs(left, right, search), "pairs long"
        )
        for visits in (home_visits, further_visits)
    )
    return union_all(pair_counts).agg(F.sum("pairs")).first()[0] / (
        queries.count() * points.count()
    )


def limit_duplicate_vectors(
    points: DataFrame, max_copies: int, rank_col: str
) -> DataFrame:
    """Keep up to ``max_copies`` points per distinct ``vector``, by ascending ``id``, ranked from 1 in ``rank_col``."""
    # The hash comes first because Spark sorts numbers much faster than arrays.
    return top_rows(
        points, [F.xxhash64("vector"), "vector"], ["id"], max_copies, rank_col
    )


# Pairs of equal-length arrays: cell ids and the indices of the rows assigned to them.
CellAssignments = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _CellIndex:
    """A broadcast ``KDTree`` and the indexed points, each with its leaf id in ``_cell``."""

    tree: Broadcast
    points: DataFrame
    search: Search

    @classmethod
    def of(cls, points: DataFrame, search: Search) -> _CellIndex:
        # Only the first few duplicates of a vector can rank in the top k, so drop the rest before the shuffle.
        points = materialize(
            limit_duplicate_vectors(
                points, search.count + search.skip_self, "_copy"
            ).drop("_copy")
        )
        num_values = max(points.agg(F.sum(F.size("vector"))).first()[0], 1)
        rows_per_cell = TILES_PER_CELL * search.tile_rows
        fraction = min(
            SAMPLE_ROWS_PER_CELL / rows_per_cell, MAX_SAMPLE_VALUES / num_values, 1.0
        )
        sample = (
            points.where(uniform("cells", search.seed, "id") < fraction)
            .select("id", "vector")
            .toArrow()
        )
        fitted_tree = KDTree.of(
            as_matrix(sample.sort_by("id")["vector"]),
            math.ceil(fraction * rows_per_cell),
        )
        tree = points.sparkSession.sparkContext.broadcast(fitted_tree)
        return cls(
            tree, materialize(_assign_cells(points, partial(_home_cells, tree))), search
        )

    def boxes(self) -> np.ndarray:
        """Compute the bounding box of each tree node's points."""
        coords = self.points.select("_cell", F.posexplode("vector"))
        extents = (
            coords.groupBy("_cell", "pos")
            .agg(F.min("col").alias("low"), F.max("col").alias("high"))
            .toArrow()
        )
        extents = extents.sort_by([("_cell", "ascending"), ("pos", "ascending")])
        cells = np.unique(extents["_cell"].to_numpy())
        lows, highs = (
            extents[name].to_numpy().reshape(len(cells), -1) for name in ("low", "high")
        )
        return self.tree.value.boxes(cells, lows, highs)

    def home_visits(self, queries: DataFrame) -> DataFrame:
        """Assign each query to the ``_cell`` that contains it."""
        return materialize(_assign_cells(queries, partial(_home_cells, self.tree)))

    def further_visits(self, home_visits: DataFrame, home_hits: DataFrame) -> DataFrame:
        """Assign each query to every other ``_cell`` within ``_reach``, the distance of its k-th home cell hit."""
        radii = home_hits.where(F.col("rank") == self.search.count).selectExpr(
            "query_id AS id", "distance AS _reach"
        )
        queries = (
            home_visits.withColumnRenamed("_cell", "_home")
            .join(radii, "id", "left")
            .fillna(math.inf, "_reach")
        )
        boxes = home_visits.sparkSession.sparkContext.broadcast(self.boxes())
        return materialize(
            _assign_cells(
                queries, partial(_cells_within_radius, self.tree, boxes, self.search)
            ).drop("_home")
        )

    def tiles(self, visits: DataFrame) -> PandasCogroupedOps:
        """Cogroup queries and points by cell, splitting only cells that are far above the target size."""
        max_rows = 2 * TILES_PER_CELL * self.search.tile_rows
        return paired_tiles(visits, self.points, "_cell", max_rows, max_rows)

    def hits_of(self, visits: DataFrame) -> DataFrame:
        """Return each query's top hits in every cell it is assigned to."""
        search = self.search
        schema = _hit_schema(visits, self.points)
        return self.tiles(visits).applyInArrow(
            lambda left, right: _search_tile(left, right, search), schema
        )


def paired_tiles(
    visits: DataFrame,
    points: DataFrame,
    place: str,
    tile_rows: int,
    tile_visits: int | None = None,
) -> PandasCogroupedOps:
    """Cogroup ``visits`` and ``points`` on the key column ``place``, which must have bounded cardinality.

    Both sides must have an ``id``. Large groups are split into a grid of tiles, each with at most roughly
    ``tile_rows`` points and ``tile_visits`` visits. ``tile_visits`` defaults to ``8 * tile_rows``.
    """
    point_buckets = points.groupBy(place).agg(
        F.ceil(F.count("*") / tile_rows).alias("_stretch")
    )
    visit_buckets = visits.groupBy(place).agg(
        F.ceil(F.count("*") / (tile_visits or 8 * tile_rows)).alias("_slice")
    )
    grid_shapes = F.broadcast(point_buckets.join(visit_buckets, place))
    # Tiles are small but compute-heavy, so fix the partition count to prevent size-based coalescing.
    spark = points.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )

    def group_by_tile(
        rows: DataFrame, bucket_col: str, replica_col: str
    ) -> GroupedData:
        bucketed = rows.join(grid_shapes, place).withColumn(
            bucket_col, hash_bucket(F.col(bucket_col), "id")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        aliased = replicated.select(
            *(F.col(name).alias(name) for name in replicated.columns)
        )
        return aliased.repartition(num_partitions, place, "_stretch", "_slice").groupBy(
            place, "_stretch", "_slice"
        )

    return group_by_tile(visits, "_slice", "_stretch").cogroup(
        group_by_tile(points, "_stretch", "_slice")
    )


def _assign_cells(
    rows: DataFrame, select_cells: Callable[[pa.RecordBatch], CellAssignments]
) -> DataFrame:
    """Emit one copy of each row for every ``_cell`` that ``select_cells`` assigns it to."""

    def build_batch(
        batch: pa.RecordBatch, assignments: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        cells, row_idx = map(np.concatenate, zip(*assignments))
        return batch.take(row_idx).append_column("_cell", pa.array(cells, pa.int64()))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, num_buffered = [], 0
            for cells, row_idx in select_cells(batch):
                buffer.append((cells, row_idx))
                num_buffered += len(row_idx)
                if num_buffered >= TILE_ROWS:
                    yield build_batch(batch, buffer)
                    buffer, num_buffered = [], 0
            if num_buffered:
                yield build_batch(batch, buffer)

    return spread(rows).mapInArrow(
        assign_partition, StructType([*rows.schema, *StructType.fromDDL("_cell long")])
    )


def _home_cells(tree: Broadcast, rows: pa.RecordBatch) -> CellAssignments:
    yield tree.value.leaves(as_matrix(rows["vector"])), np.arange(len(rows))


def _cells_within_radius(
    tree: Broadcast, boxes: Broadcast, search: Search, rows: pa.RecordBatch
) -> CellAssignments:
    """Yield the cells other than ``_home`` that may contain a point within each query's search radius, ``_reach``."""
    bounds = _DistanceBounds(
        as_matrix(rows["vector"]), rows["_reach"].to_numpy(), search
    )
    home_cells = rows["_home"].to_numpy()
    for cells, query_idx in tree.value.entered(len(rows), boxes.value, bounds.enter):
        is_other_cell = cells != home_cells[query_idx]
        yield cells[is_other_cell], query_idx[is_other_cell]


class _DistanceBounds:
    """Per-query upper bounds on the search radius, stored in ``rough`` as reduced distances.

    A reduced distance is the squared distance minus the query's squared norm, or the negated dot product.
    """

    def __init__(self, queries: np.ndarray, radii: np.ndarray, search: Search):
        self.queries = queries
        self.by_dot = search.metric == "dot"
        self.own = (queries**2).sum(axis=1)
        self.step = 0.0 if search.decimals is None else 10.0**-search.decimals
        self.rough = np.full(len(queries), np.inf)
        self.lower(
            np.arange(len(queries)), radii if self.by_dot else radii**2 - self.own
        )

    def lower(self, rows: np.ndarray, bounds: np.ndarray) -> None:
        """Tighten the given queries' bounds, leaving a tolerance for rounding."""
        sq_norms = self.own[rows]
        if self.step:
            bounds = bounds + (
                self.step
                if self.by_dot
                else self.step * (self.step + 2 * np.sqrt(np.abs(bounds + sq_norms)))
            )
        self.rough[rows] = np.minimum(
            self.rough[rows], bounds + 1e-12 * (np.abs(bounds) + sq_norms)
        )

    def enter(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return whether the bounding box is within the search radius of each given query."""
        queries = self.queries.take(rows, axis=0)
        if self.by_dot:
            return (
                -np.maximum(queries * low, queries * high).sum(axis=1)
                <= self.rough[rows]
            )
        queries -= np.minimum(np.maximum(queries, low), high)
        return (
            np.einsum("ij,ij->i", queries, queries) - self.own[rows] <= self.rough[rows]
        )


def _top_k_hits(hits: DataFrame, search: Search) -> DataFrame:
    return top_rows(hits, ["query_id"], ["distance", "neighbour_id"], search.count)


def _hit_schema(queries: DataFrame, points: DataFrame) -> StructType:
    base_schema = (
        StructType()
        .add("query_id", queries.schema["id"].dataType)
        .add("distance", "double")
    )
    neighbour_schema = points.select(
        F.col("id").alias("neighbour_id"), *_passthrough_columns(points.columns)
    ).schema
    return StructType([*base_schema, *neighbour_schema])


def _passthrough_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in ("id", "vector", *TILE_COLUMNS)]


def _scan_points(queries: DataFrame, points: DataFrame, search: Search) -> DataFrame:
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = None
        for batch in batches:
            for start in range(0, batch.num_rows, search.tile_rows):
                hits = _search_tile(
                    broadcast_queries.value,
                    pa.table(batch.slice(start, search.tile_rows)),
                    search,
                )
                top_k = (
                    hits
                    if top_k is None
                    else _keep_top_k(pa.concat_tables([top_k, hits]), search.count)
                )
        if top_k is not None:
            yield from top_k.to_batches()

    return spread(points).mapInArrow(scan_partition, _hit_schema(queries, points))


def _keep_top_k(hits: pa.Table, k: int) -> pa.Table:
    ranked = hits.sort_by(
        [(name, "ascending") for name in ("query_id", "distance", "neighbour_id")]
    )
    query_idx = (
        ranked["query_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return ranked.filter(_position_in_group(query_idx) < k)


def _search_tile(
    query_table: pa.Table, point_table: pa.Table, search: Search
) -> pa.Table:
    """Return each query's top k hits in one tile, limited to the radius in ``_reach`` if that column is present."""
    point_table = point_table.sort_by("id")
    query_idx, point_idx, distances, _ = _top_k_pairs(query_table, point_table, search)
    if "_reach" in query_table.column_names:
        in_radius = distances <= query_table["_reach"].to_numpy()[query_idx]
        query_idx = query_idx[in_radius]
        point_idx = point_idx[in_radius]
        distances = distances[in_radius]
    passthrough_cols = _passthrough_columns(point_table.column_names)
    neighbours = point_table.select(["id", *passthrough_cols]).take(point_idx)
    columns = [query_table["id"].take(query_idx), distances, *neighbours.columns]
    return pa.table(
        columns, names=["query_id", "distance", "neighbour_id", *passthrough_cols]
    )


def _count_pairs(
    query_table: pa.Table, point_table: pa.Table, search: Search
) -> pa.Table:
    return pa.table(
        {"pairs": [_top_k_pairs(query_table, point_table.sort_by("id"), search)[-1]]}
    )


def _top_k_pairs(
    query_table: pa.Table, point_table: pa.Table, search: Search
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Find each query's top k points in a tile sorted by id.

    Return the query indices, point indices, distances and number of pairs compared.
    """
    if not query_table.num_rows or not point_table.num_rows:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), 0
    k = search.count + search.skip_self
    queries = as_matrix(query_table["vector"])
    points = as_matrix(point_table["vector"])
    radii = (
        query_table["_reach"].to_numpy()
        if "_reach" in query_table.column_names
        else np.full(len(queries), np.inf)
    )
    candidate_idx = _limit_duplicate_rows(points, k)
    tile = _Tile(points[candidate_idx], search)
    results = []
    for start in range(0, len(queries), QUERIES_PER_TRAVERSAL):
        chunk = slice(start, start + QUERIES_PER_TRAVERSAL)
        query_idx, point_idx, distances = tile.nearest(
            _DistanceBounds(queries[chunk], radii[chunk], search), k
        )
        results.append((start + query_idx, candidate_idx[point_idx], distances))
    query_idx, point_idx, distances = map(np.concatenate, zip(*results))
    hit_idx = np.arange(len(query_idx))
    if search.skip_self:
        hit_idx = hit_idx[
            query_table["id"].to_numpy()[query_idx]
            != point_table["id"].to_numpy()[point_idx]
        ]
    hit_idx = hit_idx[_position_in_group(query_idx[hit_idx]) < search.count]
    return query_idx[hit_idx], point_idx[hit_idx], distances[hit_idx], tile.compared


class _Tile:
    """An in-memory k-d tree over one tile of points. ``compared`` counts the query-point pairs evaluated."""

    def __init__(self, points: np.ndarray, search: Search):
        self.points = points
        self.search = search
        self.compared = 0
        self.tree = KDTree.of(points, max(LEAF_SIZE, 4 * points.shape[1]))
        self.members = dict(self.tree.homes(points))
        corners = np.array(
            [
                (points[rows].min(axis=0), points[rows].max(axis=0))
                for rows in self.members.values()
            ]
        )
        self.boxes = self.tree.boxes(
            np.array(list(self.members)), corners[:, 0], corners[:, 1]
        )

    def nearest(
        self, bounds: _DistanceBounds, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, point indices, distances) for each query's ``k`` nearest points."""
        num_queries = len(bounds.queries)
        best_dists = np.full((num_queries, k), np.inf)
        home_leaves = np.empty(num_queries, np.int64)

        def traverse_leaves() -> Iterator[tuple[int, np.ndarray]]:
            for leaf, rows in self.tree.homes(bounds.queries):
                home_leaves[rows] = leaf
                yield leaf, rows
            for leaf, rows in self.tree.visits(num_queries, self.boxes, bounds.enter):
                yield leaf, rows[home_leaves[rows] != leaf]

        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        buffer = []
        num_buffered = 0
        for leaf, query_idx in traverse_leaves():
            step = max(DISTANCES_PER_PRODUCT // len(self.members[leaf]), 1)
            for start in range(0, len(query_idx), step):
                buffer.append(
                    self._shortlist(
                        query_idx[start : start + step],
                        self.members[leaf],
                        bounds,
                        best_dists,
                    )
                )
                num_buffered += len(buffer[-1][0])
                if num_buffered > DISTANCES_PER_BATCH:
                    top_k = self._merged(top_k, buffer, bounds, k)
                    buffer = []
                    num_buffered = 0
        return self._merged(top_k, buffer, bounds, k) if buffer else top_k

    def _shortlist(
        self,
        rows: np.ndarray,
        point_idx: np.ndarray,
        bounds: _DistanceBounds,
        best_dists: np.ndarray,
    ) -> tuple:
        """Return the candidate pairs left after pruning with a fast matrix product.

        ``best_dists`` holds each query's k smallest reduced distances so far. It and ``bounds`` are updated in place.
        """
        points = self.points[point_idx]
        k = best_dists.shape[1]
        reduced_dists = bounds.queries[rows] @ (
            points.T * (-1 if bounds.by_dot else -2)
        )
        if not bounds.by_dot:
            reduced_dists += (points**2).sum(axis=1)
        self.compared += reduced_dists.size
        active_idx = np.flatnonzero(reduced_dists.min(axis=1) <= bounds.rough[rows])
        rows = rows[active_idx]
        reduced_dists = reduced_dists[active_idx]
        best_dists[rows] = np.partition(
            np.hstack([best_dists[rows], reduced_dists]), k - 1
        )[:, :k]
        bounds.lower(rows, best_dists[rows, -1])
        pair_idx = np.flatnonzero(reduced_dists <= bounds.rough[rows, None])
        return (
            rows[pair_idx // len(point_idx)],
            point_idx[pair_idx % len(point_idx)],
            reduced_dists.take(pair_idx),
        )

    def _merged(
        self, top_k: tuple, candidates: list[tuple], bounds: _DistanceBounds, k: int
    ) -> tuple:
        """Compute exact distances for the candidates still within bounds and merge them into the current top k."""
        query_idx, point_idx, reduced_dists = map(np.concatenate, zip(*candidates))
        pair_idx = np.flatnonzero(reduced_dists <= bounds.rough[query_idx])
        results = [top_k]
        for chunk in np.array_split(
            pair_idx, len(pair_idx) * self.points.shape[1] // DISTANCES_PER_PRODUCT + 1
        ):
            left = bounds.queries[query_idx[chunk]]
            right = self.points[point_idx[chunk]]
            distances = (
                -(left * right).sum(axis=1)
                if bounds.by_dot
                else np.sqrt(((left - right) ** 2).sum(axis=1))
            )
            decimals = self.search.decimals
            results.append(
                (
                    query_idx[chunk],
                    point_idx[chunk],
                    distances if decimals is None else distances.round(decimals),
                )
            )
        query_idx, point_idx, distances = map(np.concatenate, zip(*results))
        order = np.lexsort((point_idx, distances, query_idx))
        order = order[_position_in_group(query_idx[order]) < k]
        return query_idx[order], point_idx[order], distances[order]


def _limit_duplicate_rows(points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the first ``k`` copies of each vector. Later duplicates cannot rank in the top k."""
    group_ids = np.unique(
        np.ascontiguousarray(points).view(f"V{points[0].nbytes}"), return_inverse=True
    )[1].ravel()
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_position_in_group(group_ids[order]) < k])


def _position_in_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
