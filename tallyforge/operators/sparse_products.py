"""Top-k dot products between two tables of sparse, non-negative vectors, without scoring every pair.

Implements MaxScore (Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995) for a batch of queries
using joins and windows. Each term's posting list is split into a short *head* and a *tail*. A posting is in the tail
only if at least k other postings of the term have equal or higher impact and win the tie-break against it.

1. Scoring only the heads gives each query a threshold (``floor``): a lower bound on the total of its k-th hit.
2. Each query skips its longest tail, since no document can reach the top k through one tail alone. It also skips the
   next longest tails while the sum of the upper bounds of all skipped tails stays below the threshold.
3. The remaining lists are joined and summed. If the skipped tails could still raise a partial sum to the threshold,
   their postings are looked up to complete it.

A term that occurs in every document therefore costs each query only a few dozen matches, and results stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.hashing import hash_bucket
from tallyforge.operators.joins import lookup_join, salted_join
from tallyforge.operators.ordering import top_rows
from tallyforge.workspace import materialize

# Broadcast threshold: a join side with at most this many query terms or postings may be broadcast.
BLOCK_ROWS = 1_000_000
# Otherwise a task joins at most about this many queries with this many postings of one term at a time.
TILE_ROWS = 4_096
POSTING_LIST_KEYS = ("term", "in_head")


@dataclass(frozen=True)
class Ranking:
    """Top-k settings: the number of hits, the decimal precision for comparing scores, and the tie-break direction."""

    count: int = 5
    decimals: int = 4
    greater_key_wins: bool = True

    def tie_break(self) -> Column:
        """Return the sort order for documents with equal scores."""
        return F.desc("doc") if self.greater_key_wins else F.asc("doc")

    def best(self, scored: DataFrame, *by: str) -> DataFrame:
        """Return the top-k hits for each query, with a 1-based ``rank`` and the rounded ``score``."""
        rounded = scored.withColumn("score", F.round("score", self.decimals))
        return top_rows(
            rounded, ["query", *by], [F.desc("score"), self.tie_break()], self.count
        )


@dataclass(frozen=True)
class Products:
    """The exact ``total`` of each candidate ``query`` and ``doc`` pair, and the term ``matches`` that are summed."""

    totals: DataFrame
    matches: DataFrame


def compute_candidate_products(
    query_terms: DataFrame, postings: DataFrame, ranking: Ranking
) -> Products:
    """Compute dot products for the query-document pairs that can reach the top k.

    ``query_terms`` has ``query``, ``term`` and ``weight`` columns and is read several times. ``postings`` has ``doc``,
    ``term`` and ``impact`` columns.

    The totals include every top-k hit that shares a term with its query, for any score that increases at least half
    as fast as the total. Ranking them does not shuffle the pairs unless both sides are large.
    """
    relevant = lookup_join(
        postings,
        query_terms.select("term").distinct(),
        ["term"],
        spread_by=["doc"],
        how="inner",
    )
    tiered = materialize(_mark_head_postings(relevant, ranking))
    tails = tiered.filter(~F.col("in_head"))
    smaller_count, smaller_side = min(
        (query_terms.count(), "query"), (tiered.count(), "doc")
    )
    strategy = _JoinStrategy(smaller_side if smaller_count <= BLOCK_ROWS else None)
    total = F.sum(F.col("weight") * F.col("impact")).alias("total")

    partial = (
        strategy.match(query_terms.withColumn("in_head", F.lit(True)), tiered)
        .groupBy("query", "doc")
        .agg(total)
    )
    kth_hits = top_rows(partial, ["query"], [F.desc("total")], ranking.count).filter(
        F.col("rank") == ranking.count
    )
    thresholds = kth_hits.select(
        "query", (F.col("total") - 2 * 10.0**-ranking.decimals).alias("floor")
    )
    skip_plan = materialize(_mark_skipped_tails(query_terms, tails, thresholds))

    tiers = F.when(F.col("skips"), F.array(F.lit(True))).otherwise(
        F.array(F.lit(True), F.lit(False))
    )
    matches = strategy.match(skip_plan.withColumn("in_head", F.explode(tiers)), tiered)
    candidates = (
        matches.groupBy("query", "doc", "needed")
        .agg(total)
        .filter(F.col("total") >= F.col("needed"))
    )
    return Products(
        _add_skipped_scores(candidates, skip_plan.filter("skips"), tails, strategy),
        matches,
    )


def _mark_head_postings(postings: DataFrame, ranking: Ranking) -> DataFrame:
    """Add an ``in_head`` flag to each posting.

    Documents are hashed into k buckets (``hand``). A posting is in the tail if every bucket has a posting earlier in
    tie-break order with at least the same impact. Salted slices of each posting list are pruned first, so no task
    processes the whole list.
    """
    num_salts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = (
        Window.partitionBy("term", "slice")
        .orderBy(ranking.tie_break())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_maxima = (
        F.max(F.when(F.col("hand") == i, F.col("impact")).otherwise(-1.0))
        for i in range(ranking.count)
    )
    cutoff = F.coalesce(
        F.array_min(
            F.array(*(bucket_max.over(window) for bucket_max in bucket_maxima))
        ),
        F.lit(-1.0),
    )
    bucket_cols = {
        "hand": hash_bucket(ranking.count, "doc"),
        "slice": hash_bucket(num_salts, F.lit("slice"), "doc"),
    }
    first_pass = postings.withColumns(bucket_cols).withColumn(
        "in_head", F.col("impact") > cutoff
    )
    merged = first_pass.withColumn(
        "slice", F.when(F.col("in_head"), -1).otherwise(F.col("slice"))
    )
    return merged.withColumn(
        "in_head", F.col("in_head") & (F.col("impact") > cutoff)
    ).drop(*bucket_cols)


def _mark_skipped_tails(
    terms: DataFrame, tails: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Flag the tails each query ``skips`` and add the sum ``needed`` from its other lists to reach its threshold."""
    bounds = tails.groupBy("term").agg(
        F.max("impact").alias("bound"), F.count("*").alias("length")
    )
    df = (
        lookup_join(terms, bounds, ["term"], spread_by=["query"])
        .join(thresholds, "query", "left")
        .fillna(0, "floor")
    )
    # A query's terms come from a single text, so each window partition is no larger than one input row.
    window = Window.partitionBy("query").orderBy(F.desc("length"), "term")
    upper_bound = F.col("weight") * F.col("bound")
    can_skip = (F.row_number().over(window) == 1) | (
        F.sum(upper_bound).over(window) < F.col("floor")
    )
    flagged = df.withColumn("skips", upper_bound.isNotNull() & can_skip)
    skipped_bound = F.sum(F.when(F.col("skips"), upper_bound).otherwise(0)).over(
        Window.partitionBy("query")
    )
    return flagged.select(
        "query",
        "term",
        "weight",
        "skips",
        (F.col("floor") - skipped_bound).alias("needed"),
    )


def _add_skipped_scores(
    pairs: DataFrame, skipped: DataFrame, tails: DataFrame, strategy: _JoinStrategy
) -> DataFrame:
    pairs = strategy.attach(
        pairs,
        skipped,
        "query",
        F.collect_list(F.struct("term", "weight")).alias("skipped"),
    )
    impacts = F.map_from_entries(F.collect_list(F.struct("term", "impact"))).alias(
        "impacts"
    )

    def add_term_score(acc: Column, entry: Column) -> Column:
        return acc + entry["weight"] * F.coalesce(
            F.try_element_at("impacts", entry["term"]), F.lit(0.0)
        )

    exact_total = F.coalesce(
        F.aggregate("skipped", F.col("total"), add_term_score), "total"
    ).alias("total")
    return strategy.attach(pairs, tails, "doc", impacts).select(
        "query", "doc", exact_total
    )


@dataclass(frozen=True)
class _JoinStrategy:
    """Query-document join strategy. If one side is ``small``, broadcast it and repartition the other by its key."""

    small: str | None

    def match(self, query_terms: DataFrame, postings: DataFrame) -> DataFrame:
        if self.small == "query":
            return _repartition_by_key(postings, "doc").join(
                F.broadcast(query_terms), list(POSTING_LIST_KEYS)
            )
        if self.small == "doc":
            return _repartition_by_key(query_terms, "query").join(
                F.broadcast(postings), list(POSTING_LIST_KEYS)
            )
        return _tiled_join(query_terms, postings, POSTING_LIST_KEYS)

    def attach(
        self, pairs: DataFrame, rows: DataFrame, key: str, agg_expr: Column
    ) -> DataFrame:
        """Aggregate ``rows`` by ``key`` (query or document) and join the result to each pair."""
        aggregated = _repartition_by_key(rows, key).groupBy(key).agg(agg_expr)
        if self.small is None:
            return salted_join(
                materialize(pairs), aggregated, [key], spread_by=["query", "doc"]
            )
        return pairs.join(
            F.broadcast(aggregated) if key == self.small else aggregated, key, "left"
        )


def _repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _tiled_join(
    query_terms: DataFrame, postings: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join two sides that may both be skewed on the same key by splitting each hot key into a grid of tiles."""

    def count_tiles(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(*on).agg(
            F.ceil(F.count("*") / TILE_ROWS).alias(f"{key}_tile")
        )

    grids = (
        count_tiles(query_terms, "query")
        .join(count_tiles(postings, "doc"), list(on))
        .filter("query_tile * doc_tile > 1")
    )

    def tile(rows: DataFrame, key: str, other_key: str) -> DataFrame:
        with_grid = lookup_join(rows, grids, on, spread_by=[key]).fillna(
            1, ["query_tile", "doc_tile"]
        )
        salted = with_grid.withColumn(
            f"{key}_tile", hash_bucket(F.col(f"{key}_tile"), key)
        )
        return salted.withColumn(
            f"{other_key}_tile",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_key}_tile") - 1)),
        )

    return tile(query_terms, "query", "doc").join(
        tile(postings, "doc", "query"), [*on, "query_tile", "doc_tile"]
    )
