"""Sample a corpus to target mixture weights using hierarchical token budgets.

The levels, such as domain, language and source, form a tree. Each node's budget is allocated to its children by
weight. A child that cannot fill its allocation is capped at its capacity and the shortfall is redistributed to its
siblings; only a shortfall of the whole subtree is redistributed to the parent's siblings. Each leaf then iterates
over its documents, with a new seeded shuffle per epoch, until it reaches its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.columns import all_of, first_match
from tallyforge.functions.hashing import DEFAULT_SEED, uniform
from tallyforge.operators.joins import fits_broadcast, salted_join
from tallyforge.sources.tables import create_small_dataframe
from tallyforge.workspace import materialize_as_parquet


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree: a column and the weight of each value relative to its siblings.

    Each key of ``weights`` is either a value or a path suffix that includes its ancestors, such as
    ``("news", "fr")``. The longest match takes precedence. Unmatched values, including null, use ``default``.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"The weights of {self.column} must not be negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        by_suffix = {
            key if isinstance(key, tuple) else (key,): float(weight)
            for key, weight in self.weights.items()
        }

        def ends_with(suffix: tuple[str, ...]) -> Column:
            return all_of(
                F.try_element_at(path, F.lit(i - len(suffix))) == name
                for i, name in enumerate(suffix)
            )

        longest_first = sorted(by_suffix, key=len, reverse=True)
        return first_match(
            [(ends_with(suffix), by_suffix[suffix]) for suffix in longest_first],
            float(self.default),
        )


@dataclass(frozen=True)
class Mixture:
    """Per-leaf token budgets and the documents sampled to fill them.

    ``budgets`` has each leaf's ``path``, ``documents``, ``supply`` (tokens per epoch) and ``budget``.

    ``selection`` has one row per sampled document and epoch: ``doc_id``, ``path``, ``epoch``, ``tokens``, its
    ``token_offset`` in the leaf's stream, and ``tokens_taken``, which is less than ``tokens`` only for the last
    document of a leaf.
    """

    budgets: DataFrame
    selection: DataFrame


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    tokens: Column,
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = DEFAULT_SEED,
) -> Mixture:
    """Sample exactly ``total_tokens`` tokens (default: the corpus total), or as many as ``max_epochs`` allows.

    ``tokens`` is the token count per document. Documents with a null id or no tokens (null or empty texts) and
    zero-weight subtrees are never selected. A null level value is treated as a regular node. A document that exceeds
    its leaf's budget is truncated via ``tokens_taken``. Duplicate rows count once, and ties are broken by path and id.
    Extra columns are ignored regardless of name. Empty input returns an empty mixture.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "A mixture needs a level, at least one epoch and a budget that is not negative"
        )
    doc_sizes = docs.select(
        "doc_id", leaf_path(levels).alias("path"), tokens.cast("long").alias("tokens")
    )
    # Filter after materializing, or predicate pushdown would evaluate the token count twice.
    doc_sizes = materialize_as_parquet(doc_sizes.distinct()).filter(
        F.col("doc_id").isNotNull() & (F.col("tokens") > 0)
    )
    leaves = doc_sizes.groupBy("path").agg(
        F.count("*").alias("documents"), F.sum("tokens").alias("supply")
    )
    leaves = materialize_as_parquet(leaves)
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    budgets = materialize_as_parquet(
        _leaf_budgets(leaves, levels, total_tokens, max_epochs)
    )
    return Mixture(
        budgets, _token_prefixes(doc_sizes, budgets.filter(F.col("budget") > 0), seed)
    )


def leaf_path(levels: Sequence[Level]) -> Column:
    """Return a document's root-to-leaf path as an array of level values."""
    return F.array(*(F.col(level.column).cast("string") for level in levels))


def _leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: int
) -> DataFrame:
    has_positive_weight = all_of(
        level.weight(F.slice("path", 1, depth + 1)) > 0
        for depth, level in enumerate(levels)
    )
    budgets = create_small_dataframe(
        leaves.sparkSession, [([], total_tokens)], "path array<string>, budget long"
    )
    for depth, level in enumerate(levels):
        nodes = leaves.filter(has_positive_weight).groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        )
        nodes = nodes.agg((F.sum("supply") * max_epochs).alias("capacity"))
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": level.weight(F.col("path"))}
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "shared"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` per node, at the rate that exhausts the parent budget (water-filling).

    Nodes saturate in order of capacity / weight. Each node gives a candidate rate, assuming only the preceding nodes
    are saturated. No candidate exceeds the true rate and one equals it, so the rate is their maximum.
    """
    siblings = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    running_window = siblings.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = siblings.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    remaining_budget = (
        F.col("shared") - F.sum("capacity").over(running_window) + F.col("capacity")
    )
    return (
        nodes.withColumn(
            "guess", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "share",
            F.least("capacity", F.max("guess").over(full_window) * F.col("weight")),
        )
        # Rounding the running total keeps the sum exact.
        .withColumn(
            "through", F.round(F.sum("share").over(running_window)).cast("long")
        )
        .select(
            "path",
            (F.col("through") - F.lag("through", 1, 0).over(siblings)).alias("budget"),
        )
    )


def _token_prefixes(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Compute token offsets across each leaf's epochs and keep the documents that start within its budget.

    Each shuffled epoch of ``n`` documents is split into about ``sqrt(n)`` ranges, so that no window partition holds
    much more than ``sqrt(n)`` rows regardless of leaf size.
    """
    if fits_broadcast(budgets):
        with_budgets = doc_sizes.join(F.broadcast(budgets), "path")
    else:
        with_budgets = salted_join(
            doc_sizes, budgets, ["path"], spread_by=["doc_id"], how="inner"
        )
    last_epoch = F.expr("(budget - 1) div supply").cast("int")
    doc_epochs = (
        with_budgets.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", uniform("epoch order", seed, "epoch", "doc_id"))
        .withColumn("range", F.floor(F.col("draw") * F.ceil(F.sqrt("documents"))))
    )
    epoch_window = Window.partitionBy("path", "epoch").orderBy("range")
    range_starts = (
        doc_epochs.groupBy("path", "epoch", "range")
        .agg(F.sum("tokens").alias("size"))
        .select(
            "path",
            "epoch",
            "range",
            (F.sum("size").over(epoch_window) - F.col("size")).alias("range_start"),
        )
    )
    range_window = Window.partitionBy("path", "epoch", "range").orderBy(
        "draw", "doc_id", "tokens"
    )
    offset = (
        F.col("epoch") * F.col("supply")
        + F.col("range_start")
        + F.sum("tokens").over(range_window)
        - F.col("tokens")
    )
    tokens_taken = F.least("tokens", F.col("budget") - F.col("token_offset"))
    return (
        doc_epochs.join(range_starts, ["path", "epoch", "range"])
        .withColumn("token_offset", offset)
        .filter(F.col("token_offset") < F.col("budget"))
        .select(
            "doc_id",
            "path",
            "epoch",
            "tokens",
            "token_offset",
            tokens_taken.alias("tokens_taken"),
        )
    )
