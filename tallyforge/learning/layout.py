"""Partition and sort rows to speed up MLlib's passes over the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import constant_array
from tallyforge.functions.hashing import DEFAULT_SEED, uniform
from tallyforge.workspace import materialize

RUN_BYTES = 32 << 20


def repartition_by_leaves(
    df: DataFrame, pilot_model: Model, num_partitions: int
) -> DataFrame:
    """Split rows into near-equal partitions, sorted by their leaf indices in a small pilot forest and then by ``id``.

    Adjacent rows then follow similar paths through similar trees, which improves CPU cache locality and leaves each
    task's statistics at zero for most nodes. Partition boundaries come from exact counts rather than Spark's range
    sampling, so they are deterministic. Rows in a leaf that spans a boundary are split pseudorandomly.
    """
    leaf_cols = [f"_leaf_{tree}" for tree in range(len(pilot_model.treeWeights))]
    leaf_exprs = (
        vector_to_array("_leaves")[tree].cast("int").alias(name)
        for tree, name in enumerate(leaf_cols)
    )
    leaves_df = pilot_model.transform(df, {pilot_model.leafCol: "_leaves"}).select(
        *df.columns, *leaf_exprs
    )
    leaf_counts = dict(leaves_df.groupBy(leaf_cols[0]).count().collect())
    leaf_sizes = [leaf_counts.get(leaf, 0) for leaf in range(max(leaf_counts) + 1)]
    *offsets, total_rows = accumulate(leaf_sizes, initial=0)
    offset, leaf_size = (
        constant_array(values, "long")[F.col(leaf_cols[0])]
        for values in (offsets, leaf_sizes)
    )
    position = offset + leaf_size * uniform("layout", DEFAULT_SEED, "id")
    partition_id = F.least(
        (position * num_partitions / total_rows).cast("int"), F.lit(num_partitions - 1)
    )
    partitioned_df = leaves_df.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )
    return materialize(
        partitioned_df.sortWithinPartitions(*leaf_cols, "id").select(*df.columns)
    )


def sort_in_runs(
    df: DataFrame, sort_cols: Sequence[str], run_bytes: int = RUN_BYTES
) -> DataFrame:
    """Sort each partition in runs of about ``run_bytes``. Unlike Spark's sort, this supports streaming DataFrames."""
    sort_order = [(name, "ascending") for name in sort_cols]

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            buffered_bytes = first_batch.nbytes
            while (
                buffered_bytes < run_bytes
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffered_bytes += batch.nbytes
            yield from pa.Table.from_batches(buffer).sort_by(sort_order).to_batches()

    return df.mapInArrow(sort_runs, df.schema)


def buffer_partitions(df: DataFrame) -> DataFrame:
    """Compute each partition in full before emitting any of its rows, preserving partitioning and row order."""
    indexed_df = df.withColumn("_arrival", F.monotonically_increasing_id())
    return indexed_df.sortWithinPartitions("_arrival").drop("_arrival")
