"""Compute roots, depths and subtree sizes for a parent-child table using pointer doubling.

Each iteration doubles the distance covered by every node's ancestor pointer, so the number of joins is
logarithmic in the hierarchy depth, and each iteration holds at most one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.joins import salted_join
from tallyforge.workspace import materialize_as_parquet


def walk_hierarchy(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root``, ``depth``, ``descendants`` count and ``in_loop`` flag.

    A node whose parent is null or unknown is a root. A node in or below a cycle never reaches a root, so it is
    flagged ``in_loop`` and has nulls in the other columns.
    """
    state = materialize_as_parquet(
        _initial_state(
            df.select(F.col(node_col).alias("node"), F.col(parent_col).alias("above"))
        )
    )
    unresolved_count = _count_unresolved(state)
    previous_count = None
    # Each iteration resolves at least one node until only nodes with no path to a root remain.
    while unresolved_count and unresolved_count != previous_count:
        state = materialize_as_parquet(_pointer_jump(state))
        previous_count = unresolved_count
        unresolved_count = _count_unresolved(state)
    is_rooted = F.col("rooted")
    return state.select(
        F.col("node").alias(node_col),
        F.when(is_rooted, F.col("above")).alias("root"),
        F.when(is_rooted, F.col("steps")).cast("int").alias("depth"),
        F.when(is_rooted, F.col("reached") - 1).alias("descendants"),
        (~is_rooted).alias("in_loop"),
    )


def _initial_state(edges: DataFrame) -> DataFrame:
    """Build the initial state, with a jump distance of one.

    ``above`` is the ancestor ``steps`` levels up, or the root once the node is ``rooted``. ``reached``
    counts the node itself and its descendants less than the current jump distance below it.
    """
    known_nodes = edges.select(
        F.col("node").alias("above"), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    return salted_join(edges, known_nodes, ["above"], spread_by=["node"]).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("above")).alias("above"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("steps"),
        is_root.alias("rooted"),
        F.lit(1).cast("long").alias("reached"),
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    unresolved = state.filter(~F.col("rooted"))
    ancestors = state.select(
        F.col("node").alias("above"),
        F.struct("above", "steps", "rooted").alias("onward"),
    )
    advanced = salted_join(
        unresolved, ancestors, ["above"], spread_by=["node"], how="inner"
    ).select(
        "node",
        "onward.above",
        (F.col("steps") + F.col("onward.steps")).alias("steps"),
        "onward.rooted",
        "reached",
    )
    size_increments = unresolved.groupBy(F.col("above").alias("node")).agg(
        F.sum("reached").alias("gain")
    )
    return (
        advanced.unionByName(state.filter("rooted"))
        .join(size_increments, "node", "left")
        .withColumn("reached", F.col("reached") + F.coalesce("gain", F.lit(0)))
        .drop("gain")
    )


def _count_unresolved(state: DataFrame) -> int:
    return state.filter(~F.col("rooted")).count()
