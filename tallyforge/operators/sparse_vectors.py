"""Nearest-neighbour search and interpolation for sparse vectors, such as TF-IDF weights, without densifying them.

A sparse ``vector`` is an array of structs of a ``term`` and its positive ``weight``, sorted by term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.arrays import array_sum
from tallyforge.functions.columns import ColumnLike
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.neighbours import limit_duplicate_vectors, paired_tiles
from tallyforge.operators.sparse_products import Ranking
from tallyforge.workspace import materialize

TIE_DECIMALS = 10
LEAST_TILE_ROWS, MOST_TILE_ROWS = 1 << 10, 1 << 15
MAX_TILE_WEIGHTS = 1 << 21
# Terms in at least this fraction of a tile's points use dense matrix multiplication; the rest use posting lists.
COMMON_TERM_FRACTION = 1 / 12
MAX_COMMON_TERMS = 256
QUERIES_PER_PRODUCT = 64


def collect_sparse_vector() -> Column:
    """Return an aggregate expression that collects one text's ``term`` and ``weight`` rows into a ``vector``."""
    return F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("vector")


def interpolate_vectors(start: ColumnLike, end: ColumnLike, gap: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by the fraction ``gap``, over the union of their terms."""

    def interpolate(term: Column, start_weight: Column, end_weight: Column) -> Column:
        start_weight = F.coalesce(start_weight, F.lit(0.0))
        end_weight = F.coalesce(end_weight, F.lit(0.0))
        return F.struct(
            term.alias("term"),
            (start_weight + gap * (end_weight - start_weight)).alias("weight"),
        )

    return F.sort_array(
        F.map_values(
            F.map_zip_with(
                F.map_from_entries(start), F.map_from_entries(end), interpolate
            )
        )
    )


def sparse_nearest_neighbours(
    queries: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    """Find each query's exact ``count`` nearest neighbours, excluding the point with the same id.

    Returns ``query_id``, ``rank``, ``distance`` and ``neighbour_id``. Both inputs have a unique ``id`` and a
    ``vector``, and are read more than once. Ties go to the smaller id.

    Each dot product is offset by half the difference between the maximum squared norm and the point's squared norm.
    The highest total then corresponds to the smallest Euclidean distance, even when no term is shared. Each query
    tile is compared with each point tile in a task that emits only the top hits, so runtime grows with the number of
    pairs, but the full set of pairs is never shuffled or stored.
    """
    sq_norm = array_sum(
        F.transform("vector.weight", lambda weight: weight * weight)
    ).alias("square")
    # Deduplicate query vectors and cap duplicate points, since only the first few copies can be hits.
    candidates = materialize(
        limit_duplicate_vectors(
            points.select("id", "vector", sq_norm), count + 1, "copy"
        )
    )
    deduped = materialize(
        queries.groupBy("vector").agg(F.min("id").alias("id")).select("*", sq_norm)
    )
    max_sq_norm, min_weight = (
        candidates.agg(F.max("square"), F.min(F.array_min("vector.weight")))
        .fillna(0)
        .first()
    )
    if min_weight < 0:
        raise ValueError("Sparse vectors must not have negative weights")

    totals = _top_k_per_tile(
        deduped,
        candidates.withColumn("start", (max_sq_norm - F.col("square")) / 2),
        count + 1,
    )
    top_hits = Ranking(count + 1, TIE_DECIMALS, greater_key_wins=False).best(totals)
    sorted_hits = F.sort_array(F.collect_list(F.struct("rank", "doc", "total"))).alias(
        "hits"
    )
    hits_by_vector = (
        top_hits.groupBy(F.col("query").alias("id"))
        .agg(sorted_hits)
        .join(deduped, "id")
        .drop("id")
    )

    query_hits = lookup_join(
        queries.select("id", "vector"),
        hits_by_vector,
        ["vector"],
        spread_by=["id"],
        how="inner",
    )
    neighbours = F.slice(
        F.filter("hits", lambda hit: hit["doc"] != F.col("id")), 1, count
    )
    return query_hits.select(
        "id", "square", F.posexplode(neighbours).alias("place", "hit")
    ).select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.sqrt(
            F.greatest(
                F.col("square") + max_sq_norm - 2 * F.col("hit.total"), F.lit(0.0)
            )
        ).alias("distance"),
        F.col("hit.doc").alias("neighbour_id"),
    )


def _top_k_per_tile(queries: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Return each ``query``'s top-k points per tile as ``doc``, with the ``total`` and its rounded value, ``score``."""

    def choose_tile_size(df: DataFrame, min_tiles: int) -> int:
        num_rows, num_weights = (
            df.agg(F.count("*"), F.sum(F.size("vector"))).fillna(0).first()
        )
        target_rows = min(max(num_rows / min_tiles, LEAST_TILE_ROWS), MOST_TILE_ROWS)
        return math.ceil(
            min(target_rows, MAX_TILE_WEIGHTS * (num_rows + 1) / (num_weights + 1))
        )

    def project(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(
            "id",
            "vector.term",
            "vector.weight",
            F.lit(0).alias("everywhere"),
            *extra_cols,
        )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    sizes = choose_tile_size(points, 1), choose_tile_size(queries, 2 * parallelism)
    # Checkpoint so the optimiser cannot constant-fold the join key and produce a cross join.
    tiles = paired_tiles(
        materialize(project(queries)),
        materialize(project(points, "start")),
        "everywhere",
        *sizes,
    )
    id_schema = (
        StructType()
        .add("query", queries.schema["id"].dataType)
        .add("doc", points.schema["id"].dataType)
    )
    schema = id_schema.add("total", "double").add("score", "double")
    return tiles.applyInArrow(
        lambda query_tile, point_tile: _search_tile(query_tile, point_tile, count),
        schema,
    )


def _search_tile(queries: pa.Table, points: pa.Table, count: int) -> pa.Table:
    points, count = points.sort_by("id"), min(count, len(points))
    top_k = np.zeros((len(queries), count), np.int64)
    totals = np.zeros((len(queries), count))
    if top_k.size:
        # Block maxima come from distinct points, so they give a lower bound on the top k without a full sort.
        block_starts = np.arange(0, len(points), max(len(points) // (8 * count), 1))
        for row, products in enumerate(_dot_products(queries, points)):
            threshold = np.sort(np.maximum.reduceat(products, block_starts))[-count]
            candidates = np.flatnonzero(products >= threshold - 2 * 10.0**-TIE_DECIMALS)
            top_k[row] = candidates[
                np.argsort(-products[candidates].round(TIE_DECIMALS), kind="stable")[
                    :count
                ]
            ]
            totals[row] = products[top_k[row]]
    ids = {
        "query": queries["id"].take(np.arange(len(queries)).repeat(count)),
        "doc": points["id"].take(top_k.ravel()),
    }
    return pa.table(
        {**ids, "total": totals.ravel(), "score": totals.ravel().round(TIE_DECIMALS)}
    )


def _dot_products(queries: pa.Table, points: pa.Table) -> Iterator[np.ndarray]:
    """Yield one array per query, holding each point's ``start`` offset plus its dot product with the query."""
    vocabulary = pc.unique(pc.list_flatten(points["term"]))
    point_rows, terms, weights = _entries(points, vocabulary)
    freqs = np.bincount(terms, minlength=len(vocabulary))
    common = np.argsort(-freqs)[
        : min(
            np.count_nonzero(freqs >= COMMON_TERM_FRACTION * len(points)),
            MAX_COMMON_TERMS,
        )
    ]
    term_to_col = np.full(len(vocabulary), len(common))
    term_to_col[common] = np.arange(len(common))

    def to_dense(
        size: int,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        bias: np.ndarray,
    ) -> np.ndarray:
        matrix = np.zeros((size, len(common) + 1))
        matrix[rows, term_to_col[terms]] = weights
        matrix[:, -1] = bias
        return matrix

    point_matrix = to_dense(
        len(points), point_rows, terms, weights, points["start"].to_numpy()
    ).T
    term_order = np.argsort(terms, kind="stable")
    posting_ends = np.cumsum(freqs)
    point_rows, weights = point_rows[term_order], weights[term_order]
    entries = _entries(queries, vocabulary)
    query_matrix = to_dense(len(queries), *entries, np.ones(len(queries)))
    query_rows, rare_terms, rare_weights = (
        array[term_to_col[entries[1]] == len(common)] for array in entries
    )
    offsets = np.searchsorted(query_rows, np.arange(len(queries) + 1)).tolist()
    for start in range(0, len(queries), QUERIES_PER_PRODUCT):
        for row, products in enumerate(
            query_matrix[start : start + QUERIES_PER_PRODUCT] @ point_matrix, start
        ):
            query_slice = slice(offsets[row], offsets[row + 1])
            lengths = freqs[rare_terms[query_slice]]
            postings = (
                posting_ends[rare_terms[query_slice]] - lengths.cumsum()
            ).repeat(lengths)
            postings += np.arange(len(postings))
            np.add.at(
                products,
                point_rows[postings],
                weights[postings] * rare_weights[query_slice].repeat(lengths),
            )
            yield products


def _entries(
    vectors: pa.Table, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, vocabulary indices and weights (COO format) of all in-vocabulary entries."""
    term_lists = vectors["term"].combine_chunks()
    terms = pc.index_in(term_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    rows = np.arange(len(term_lists)).repeat(term_lists.value_lengths().to_numpy())
    in_vocabulary = terms >= 0
    return (
        rows[in_vocabulary],
        terms[in_vocabulary],
        pc.list_flatten(vectors["weight"]).to_numpy()[in_vocabulary],
    )
