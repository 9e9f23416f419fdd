"""A persistent index for approximate nearest-neighbour search, with support for incremental appends.

This is an inverted file (IVF) index with quantised residuals and re-ranking (Jégou et al., "Searching in One Billion
Vectors", 2011). K-means partitions the space into cells, and each vector is indexed in its nearest cell with one byte
per dimension. A query scans only the codes in its nearest cells, then its top candidates are re-ranked by exact
distance.

The cell count scales with the square root of the vector count, so queries scan a smaller fraction as the index grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.arrays import euclidean_distance
from tallyforge.functions.hashing import DEFAULT_SEED, draw
from tallyforge.functions.numeric import quotient
from tallyforge.operators.centres import train_centroids
from tallyforge.operators.joins import fits_broadcast, salted_join
from tallyforge.operators.matrices import as_list_array, as_matrix, squared_distances
from tallyforge.operators.neighbours import (
    DISTANCES_PER_BATCH,
    TILE_ROWS,
    Search,
    limit_duplicate_vectors,
    nearest_neighbours,
    paired_tiles,
)
from tallyforge.operators.ordering import top_rows
from tallyforge.sources import files
from tallyforge.sources.store import VersionedDirectory, write_tables
from tallyforge.sources.tables import spread
from tallyforge.workspace import materialize

CELLS_PER_SQRT_ROWS = 8
MIN_CELL_ROWS = 4
# The centroids are broadcast, so cap their total size (cells x dimensions).
MAX_CENTROID_VALUES = 1 << 23
TRAINING_ITERATIONS = 8
SAMPLE_QUERIES = 512
MAX_HITS = 100
CANDIDATES_PER_HIT = 3
MAX_CELLS_IN_FILTER = 2_000
MAX_QUANTIZED_VALUE = 127
# A code is one eighth the size of a query vector, so use large shards to limit query replication.
TILES_PER_SHARD = 8


@dataclass(frozen=True)
class ProbeTuning:
    """The number of cells to probe per query, and the fraction of sample hits that matched exact search at each rank."""

    probes: int
    sample_recall: float | None = None


@dataclass(frozen=True)
class SearchResults:
    """The search ``hits`` and the fraction of all (query, indexed vector) pairs that were compared."""

    hits: DataFrame
    share_compared: float


class VectorIndex:
    """A vector index stored in one directory. Writes are atomic and assume a single writer.

    Points and queries must have a unique ``id`` and a finite ``vector``, all of the same dimension. Any other
    columns of the points are stored and returned with each hit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.loads = VersionedDirectory(spark, f"{folder}/loads")
        self.tunings = VersionedDirectory(spark, f"{folder}/tunings")
        centres = (
            spark.read.schema("cell long, centre array<double>")
            .parquet(f"{folder}/centres")
            .toArrow()
        )
        self.centres = spark.sparkContext.broadcast(
            as_matrix(centres.sort_by("cell")["centre"])
        )

    @classmethod
    def build(
        cls, points_df: DataFrame, root: str, seed: int = DEFAULT_SEED
    ) -> VectorIndex:
        """Train centroids and index the points, replacing any existing index under ``root``."""
        spark = points_df.sparkSession
        points_df = materialize(points_df)
        centres = _train_index_centroids(points_df, seed)
        with VersionedDirectory(spark, root).publish() as folder:
            table = pa.table(
                {"cell": np.arange(len(centres)), "centre": as_list_array(centres)}
            )
            spark.createDataFrame(table).write.parquet(f"{folder}/centres")
            index = cls(spark, folder)
            index.add(points_df)
        return index

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> VectorIndex:
        """Load the index stored under ``root``. Raise ``FileNotFoundError`` if none has been built."""
        return cls(spark, VersionedDirectory(spark, root).latest("vector index"))

    def add(self, points_df: DataFrame) -> None:
        """Append points to the existing cells without reading or rewriting stored data. Their ids must be new."""
        # Only the first few duplicates of a vector can ever be hits, so the rest are stored but not indexed.
        indexed_df = limit_duplicate_vectors(
            points_df.select("id", "vector"), MAX_HITS + 1, "copy"
        )
        schema = _extend_schema(
            indexed_df.drop("vector"), "cell long, scale double, code binary"
        )
        codes_df = indexed_df.mapInArrow(
            partial(_quantize_vectors, self.centres), schema
        ).sortWithinPartitions("cell")
        with self.loads.publish() as folder:
            write_tables(folder, {"codes": codes_df, "vectors": points_df})

    def tune(
        self, queries_df: DataFrame, count: int, recall: float, skip_self: bool = False
    ) -> ProbeTuning:
        """Find and save the smallest probe count that reaches the target ``recall``.

        Recall is the fraction of hits that match the exact neighbour at the same rank. It is measured in one scan of
        the vectors, on up to ``SAMPLE_QUERIES`` random rows of ``queries_df``, which should be representative.
        """
        shuffled_df = queries_df.select("id", "vector").orderBy(
            draw("sample queries", DEFAULT_SEED, "id")
        )
        sample_df = materialize(shuffled_df.limit(SAMPLE_QUERIES))
        points_df = self._read("vectors").select(
            "id", "vector", F.col("vector").alias("neighbour")
        )
        ground_truth = nearest_neighbours(
            sample_df, points_df, Search(count, skip_self=skip_self)
        )
        ground_truth = ground_truth.join(
            sample_df.toDF("query_id", "query"), "query_id"
        ).toArrow()
        ground_truth = ground_truth.sort_by(
            [("query_id", "ascending"), ("rank", "ascending")]
        )
        if not len(ground_truth):
            return self.tuning()
        probes_per_hit = _required_probes(
            as_matrix(ground_truth["query"]),
            as_matrix(ground_truth["neighbour"]),
            self.centres.value,
        )
        probes_by_query = np.split(
            probes_per_hit, np.flatnonzero(ground_truth["rank"].to_numpy() == 1)[1:]
        )
        required_probes = np.concatenate(
            [np.maximum.accumulate(query_probes) for query_probes in probes_by_query]
        )
        probes = int(np.quantile(required_probes, recall, method="higher"))
        tuning = ProbeTuning(probes, float((required_probes <= probes).mean()))
        with self.tunings.publish() as folder:
            files.write_json(self.spark, f"{folder}/tuning.json", asdict(tuning))
        return tuning

    def tuning(self) -> ProbeTuning:
        """Return the latest tuning, or default to probing every cell if the index has not been tuned."""
        if not self.tunings.published():
            return ProbeTuning(len(self.centres.value))
        return ProbeTuning(
            **files.read_json(self.spark, f"{self.tunings.latest()}/tuning.json")
        )

    def search(
        self, queries_df: DataFrame, count: int, skip_self: bool = False
    ) -> SearchResults:
        """Return approximate nearest neighbours as ``query_id``, ``rank``, ``neighbour_id`` and exact ``distance``.

        Ties are broken by ascending id. Extra cells are probed if there are too few candidates, so a query has fewer
        than ``count`` hits only if fewer points are stored. ``skip_self`` excludes the point with the query's own id.
        """
        if not 0 < count <= MAX_HITS:
            raise ValueError(
                f"The number of neighbours must lie between 1 and {MAX_HITS}"
            )
        queries_df = materialize(spread(queries_df.select("id", "vector")))
        candidates_df, share_compared = self._shortlist(queries_df, count + skip_self)
        if skip_self:
            candidates_df = candidates_df.filter(F.col("id") != F.col("query_id"))
        if fits_broadcast(candidates_df):
            joined_df = self._read("vectors").join(F.broadcast(candidates_df), "id")
        else:
            joined_df = salted_join(
                candidates_df,
                self._read("vectors"),
                ["id"],
                spread_by=["query_id"],
                how="inner",
            )
        vector_cols = (
            F.col(name).cast("array<double>") for name in ("vector", "_query")
        )
        scored_df = joined_df.join(queries_df.toDF("query_id", "_query"), "query_id")
        scored_df = scored_df.withColumn(
            "distance", euclidean_distance(*vector_cols)
        ).drop("vector", "_query")
        hits_df = top_rows(
            scored_df, ["query_id"], ["distance", "id"], count
        ).withColumnRenamed("id", "neighbour_id")
        return SearchResults(hits_df, share_compared)

    def _shortlist(self, queries_df: DataFrame, wanted: int) -> tuple[DataFrame, float]:
        """Return each query's top candidate ids by approximate distance, and the fraction of all pairs compared."""
        codes_df = self._read("codes").filter(F.col("copy") <= wanted).drop("copy")
        sizes = self._per_cell(codes_df)
        # A shard is a range of consecutive cells. A query is sent to it once, however many of those cells it probes.
        rows_per_shard = TILES_PER_SHARD * TILE_ROWS
        cells_per_shard = max(
            1, len(sizes) * rows_per_shard // max(int(sizes.sum()), 1)
        )
        route = partial(
            _route_queries,
            self.centres,
            sizes,
            self.tuning().probes,
            wanted,
            cells_per_shard,
        )
        routed_df = materialize(
            queries_df.mapInArrow(
                route, _extend_schema(queries_df, "shard long, cells array<int>")
            )
        )
        queries_per_cell = self._per_cell(
            routed_df.select(F.explode("cells").alias("cell"))
        )
        if np.count_nonzero(queries_per_cell) <= min(
            MAX_CELLS_IN_FILTER, len(sizes) // 2
        ):
            codes_df = codes_df.filter(
                F.col("cell").isin(np.flatnonzero(queries_per_cell).tolist())
            )

        num_candidates = CANDIDATES_PER_HIT * wanted
        id_type = queries_df.schema["id"].dataType
        schema = (
            StructType()
            .add("query_id", id_type)
            .add(codes_df.schema["id"])
            .add("estimate", "double")
        )
        sharded_df = codes_df.withColumn("shard", quotient("cell", cells_per_shard))
        # Each routed query holds a full vector and a list of cells, so queries dominate a tile's memory usage.
        tiles = paired_tiles(
            routed_df,
            sharded_df,
            "shard",
            2 * rows_per_shard,
            tile_visits=2 * TILE_ROWS,
        )
        centres = self.centres
        estimates_df = tiles.applyInArrow(
            lambda queries, codes: _approximate_top_k(
                centres.value, num_candidates, queries, codes
            ),
            schema,
        )
        candidates_df = top_rows(
            estimates_df, ["query_id"], ["estimate", "id"], num_candidates
        ).select("query_id", "id")
        return materialize(candidates_df), float(
            queries_per_cell @ sizes / max(queries_df.count() * sizes.sum(), 1)
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{folder}/{table}" for folder in self.loads.published().values())
        )

    def _per_cell(self, rows: DataFrame) -> np.ndarray:
        counts = rows.groupBy("cell").count().toArrow()
        return np.bincount(
            counts["cell"].to_numpy(),
            counts["count"].to_numpy(),
            len(self.centres.value),
        )


def _train_index_centroids(points_df: DataFrame, seed: int) -> np.ndarray:
    row_count, dimensions = points_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_cells = min(
        round(CELLS_PER_SQRT_ROWS * math.sqrt(row_count)),
        row_count // MIN_CELL_ROWS,
        MAX_CENTROID_VALUES // dimensions,
    )
    return (
        train_centroids(points_df, row_count, num_cells, TRAINING_ITERATIONS, seed)
        if num_cells > 1
        else np.zeros((1, dimensions))
    )


def _extend_schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns)])


def _batched_centroid_distances(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices with their squared distances to all centroids. A single-cell index accepts any dimension."""
    batch_size = max(1, DISTANCES_PER_BATCH // len(centres))
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    ):
        if len(centres) == 1:
            yield rows, np.zeros((len(vectors[rows]), 1))
        elif vectors.shape[1] != centres.shape[1]:
            raise ValueError(
                f"The index holds vectors of {centres.shape[1]} values, not of {vectors.shape[1]}"
            )
        else:
            yield rows, squared_distances(vectors[rows], centres)


def _quantize_vectors(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its nearest ``cell`` and quantise its residual as an int8 ``code`` times ``scale``."""
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        for rows, sq_distances in _batched_centroid_distances(vectors, centres.value):
            cells = sq_distances.argmin(axis=1)
            residuals = vectors[rows] - centres.value[cells]
            scales = np.abs(residuals).max(axis=1) / MAX_QUANTIZED_VALUE
            codes = np.rint(
                residuals / np.where(scales > 0, scales, 1)[:, None]
            ).astype(np.int8)
            code_cols = {
                "cell": cells,
                "scale": scales,
                "code": pa.array(map(np.ndarray.tobytes, codes), pa.binary()),
            }
            yield pa.record_batch(
                {"id": batch["id"][rows], "copy": batch["copy"][rows], **code_cols}
            )


def _required_probes(
    queries: np.ndarray, neighbours: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the number of probes needed to reach the neighbour's cell for each (query, neighbour) pair."""
    batches = zip(
        _batched_centroid_distances(queries, centres),
        _batched_centroid_distances(neighbours, centres),
    )
    probe_masks = (
        query_dist
        <= np.take_along_axis(query_dist, neighbour_dist.argmin(axis=1)[:, None], 1)
        for (_, query_dist), (_, neighbour_dist) in batches
    )
    return np.concatenate([mask.sum(axis=1) for mask in probe_masks])


def _route_queries(
    centres: Broadcast,
    sizes: np.ndarray,
    probes: int,
    wanted: int,
    span: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed ``shard``, with the ``cells`` to probe in that shard."""
    for batch in batches:
        for rows, sq_distances in _batched_centroid_distances(
            as_matrix(batch["vector"]), centres.value
        ):
            probe_mask = (
                sq_distances <= np.partition(sq_distances, probes - 1)[:, [probes - 1]]
            )
            for underfilled_query in np.flatnonzero(probe_mask @ sizes < wanted):
                nearest = np.argsort(sq_distances[underfilled_query])
                probe_mask[
                    underfilled_query,
                    nearest[: np.searchsorted(np.cumsum(sizes[nearest]), wanted) + 1],
                ] = True
            query_indices, cells = np.nonzero(probe_mask)
            starts = np.flatnonzero(
                np.diff(query_indices * len(sizes) + cells // span, prepend=-1)
            )
            cell_lists = pa.ListArray.from_arrays(
                np.append(starts, len(cells)), cells.astype(np.int32)
            )
            routed = batch[rows].take(query_indices[starts])
            yield routed.append_column(
                "shard", pa.array(cells[starts] // span)
            ).append_column("cells", cell_lists)


def _approximate_top_k(
    centres: np.ndarray, length: int, query_table: pa.Table, code_table: pa.Table
) -> pa.Table:
    """Return each query's ``length`` smallest squared distances to the decoded vectors of its probed cells in one tile."""
    query_table = query_table.sort_by("id")
    code_table = code_table.sort_by([("cell", "ascending"), ("id", "ascending")])
    queries = as_matrix(query_table["vector"])
    cells = query_table["cells"].combine_chunks()
    probe_table = pa.table(
        {"cell": cells.flatten(), "query": pc.list_parent_indices(cells)}
    ).sort_by("cell")
    probed_cells = probe_table["cell"].to_numpy().astype(np.int64)
    query_indices = probe_table["query"].to_numpy()
    codes = np.frombuffer(b"".join(code_table["code"].to_pylist()), np.int8).reshape(
        len(code_table), -1 if len(code_table) else 0
    )
    scales = code_table["scale"].to_numpy()[:, None]

    best_distances = np.full((len(query_table), length), np.inf)
    best_rows = np.zeros((len(query_table), length), np.int64)
    for cell, offset, size in zip(
        *np.unique(code_table["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        residuals = codes[offset : offset + size] * scales[offset : offset + size]
        cell_queries, batch_size = (
            query_indices[slice(*np.searchsorted(probed_cells, [cell, cell + 1]))],
            DISTANCES_PER_BATCH // size,
        )
        for rows in (
            cell_queries[start : start + batch_size]
            for start in range(0, len(cell_queries), batch_size)
        ):
            sq_distances = np.hstack(
                [
                    best_distances[rows],
                    squared_distances(queries[rows] - centres[cell], residuals),
                ]
            )
            top_indices = np.argpartition(sq_distances, length - 1)[:, :length]
            previous_rows = np.take_along_axis(
                best_rows[rows], np.minimum(top_indices, length - 1), 1
            )
            best_rows[rows] = np.where(
                top_indices < length, previous_rows, offset + top_indices - length
            )
            best_distances[rows] = np.take_along_axis(sq_distances, top_indices, 1)
    valid_indices = np.nonzero(best_distances < np.inf)
    ids = {
        "query_id": query_table["id"].take(valid_indices[0]),
        "id": code_table["id"].take(best_rows[valid_indices]),
    }
    return pa.table({**ids, "estimate": best_distances[valid_indices]})
