"""Oversample minority classes by interpolating between neighbours (SMOTE, Chawla et al. 2002) or duplicating rows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED, draw, uniform
from tallyforge.functions.numeric import quotient
from tallyforge.operators import sparse_vectors
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.neighbours import Search, nearest_neighbours
from tallyforge.operators.ordering import number_rows
from tallyforge.workspace import materialize

SAMPLES_PER_CHUNK = 10_000


def class_deficits(class_sizes: Mapping[Any, int], smallest: int) -> dict[Any, int]:
    """Return how many rows each minority class needs to match the largest, skipping those under ``smallest`` rows."""
    majority_size = max(class_sizes.values(), default=0)
    return {
        label: majority_size - size
        for label, size in class_sizes.items()
        if smallest <= size < majority_size
    }


def interpolate(
    class_df: DataFrame, size: int, wanted: int, search: Search = Search(5)
) -> DataFrame:
    """Generate ``wanted`` synthetic vectors, each at a random point between a row and one of its nearest neighbours.

    ``class_df`` holds the ``size`` rows (at least two) of a single class, each with a unique ``id`` and a ``vector``.
    The output columns are ``synthetic_no``, ``source_id``, ``neighbour_id``, ``gap`` and ``vector``. ``search`` sets
    the number of candidate neighbours and the seed.
    """
    shuffled = materialize(
        _number_randomly(class_df.select("id", "vector"), search.seed)
    )
    sources = shuffled.filter(F.col("_turn") <= wanted)
    points = shuffled.select("id", "vector", F.col("vector").alias("far_end"))
    num_neighbours = max(min(search.count, size - 1), 1)
    hits = nearest_neighbours(
        sources, points, replace(search, count=num_neighbours, skip_self=True)
    )
    vector_expr = F.zip_with(
        "vector",
        "pick.far_end",
        lambda start, end: start + F.col("gap") * (end - start),
    )
    return _generate_synthetic_vectors(
        sources, hits, size, wanted, vector_expr, search.seed
    )


def interpolate_sparse(
    class_df: DataFrame,
    size: int,
    wanted: int,
    num_neighbours: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like ``interpolate``, but for the term-weight arrays of ``sparse_vectors``. Vectors are never densified."""
    shuffled = materialize(_number_randomly(class_df.select("id", "vector"), seed))
    sources = shuffled.filter(F.col("_turn") <= wanted)
    hits = sparse_vectors.sparse_nearest_neighbours(sources, shuffled, num_neighbours)
    neighbour_vectors = shuffled.selectExpr("id AS neighbour_id", "vector AS far_end")
    hits = lookup_join(
        hits, neighbour_vectors, ["neighbour_id"], spread_by=["query_id"], how="inner"
    )
    return _generate_synthetic_vectors(
        sources,
        hits,
        size,
        wanted,
        sparse_vectors.interpolate_vectors("vector", "pick.far_end", F.col("gap")),
        seed,
    )


def _generate_synthetic_vectors(
    sources: DataFrame,
    hits: DataFrame,
    size: int,
    wanted: int,
    vector_expr: Column,
    seed: int,
) -> DataFrame:
    """Sample a neighbour (``pick``) and interpolation weight (``gap``) per new row, then evaluate ``vector_expr``."""
    candidates = hits.groupBy(F.col("query_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbour_id", "far_end"))).alias(
            "choices"
        )
    )
    neighbour = F.get(
        "choices",
        F.pmod(draw("neighbour", seed, "synthetic_no"), F.size("choices")).cast("int"),
    )
    samples = _assign_round_robin(
        sources.join(candidates, "id"), size, wanted
    ).withColumns({"pick": neighbour, "gap": uniform("gap", seed, "synthetic_no")})
    return samples.select(
        "synthetic_no",
        F.col("id").alias("source_id"),
        "pick.neighbour_id",
        "gap",
        vector_expr.alias("vector"),
    )


def repeat(
    class_df: DataFrame, size: int, wanted: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``wanted`` copies of randomly chosen rows, each with a ``synthetic_no``.

    Use this for categorical features, which cannot be interpolated.
    """
    sources = _number_randomly(class_df, seed).filter(F.col("_turn") <= wanted)
    return _assign_round_robin(sources, size, wanted).drop("_turn")


def _number_randomly(class_df: DataFrame, seed: int) -> DataFrame:
    return number_rows(class_df, [draw("source", seed, "id"), "id"], name="_turn")


def _assign_round_robin(sources: DataFrame, size: int, wanted: int) -> DataFrame:
    """Assign ``synthetic_no`` values 1 to ``wanted`` to the source rows in round-robin order.

    A very small class may need millions of samples per row, so these are first chunked and repartitioned across tasks.
    """
    size = max(size, 1)
    last_round = quotient(wanted - F.col("_turn"), size)
    chunks = sources.withColumn(
        "_first_lap",
        F.explode(F.sequence(F.lit(0), last_round, F.lit(SAMPLES_PER_CHUNK))),
    )
    if math.ceil(wanted / size) > SAMPLES_PER_CHUNK:
        num_partitions = int(
            sources.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks = chunks.repartition(num_partitions, "_turn", "_first_lap")
    rounds = F.sequence(
        F.col("_first_lap"),
        F.least(F.col("_first_lap") + SAMPLES_PER_CHUNK - 1, last_round),
    )
    exploded = chunks.withColumn("_lap", F.explode(rounds))
    return exploded.withColumn(
        "synthetic_no", F.col("_turn") + F.col("_lap") * size
    ).drop("_first_lap", "_lap")
