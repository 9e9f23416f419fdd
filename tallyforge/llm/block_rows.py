"""Represent a table of vectors as a tall MLlib ``BlockMatrix``, laid out to parallelize matrix multiplication.

MLlib partitions a product by its output blocks. The scatter matrix of a tall matrix is a single block, so every row
would be shuffled to one task. To avoid this, row blocks are assigned round-robin to several block columns (*lanes*),
and the remaining blocks are implicit zeros. The product is then a square grid of blocks, each computed from a few
row blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.numeric import quotient
from tallyforge.operators.matrices import as_list_array
from tallyforge.workspace import materialize_as_parquet, resolve_output_dir

BLOCK_VALUES = 1 << 19
BLOCKS_PER_TASK = 8
# MLlib collects all block indices of a product to the driver, so larger tables are split into multiple panels.
BLOCKS_PER_PANEL = 1 << 16

BLOCK_SCHEMA = StructType().add("number", "long").add("block", MatrixUDT())


def build_panels(
    df: DataFrame, width: int, to_matrix: Callable[[pa.Table], np.ndarray]
) -> list[Panel]:
    """Split a materialized DataFrame into panels of indexed row blocks, without shuffling its rows.

    ``to_matrix`` converts an Arrow table to a matrix with ``width`` columns.
    """
    full_panel = Panel.of(df, width, to_matrix)
    num_panels = math.ceil(full_panel.count / BLOCKS_PER_PANEL)
    if num_panels <= 1:
        return [full_panel] * num_panels
    spark = df.sparkSession
    panels_dir = resolve_output_dir(spark, "panels")
    df.withColumn("_panel", F.spark_partition_id() % num_panels).write.partitionBy(
        "_panel"
    ).parquet(panels_dir)
    partitioned_df = spark.read.parquet(panels_dir)
    panels = (
        Panel.of(partitioned_df.filter(F.col("_panel") == i), width, to_matrix)
        for i in range(num_panels)
    )
    return [panel for panel in panels if panel.count]


@dataclass(frozen=True)
class Panel:
    """A group of ``count`` indexed row blocks, each with ``width`` columns and up to ``height`` rows."""

    blocks: DataFrame
    count: int
    height: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, width: int, to_matrix: Callable[[pa.Table], np.ndarray]
    ) -> Panel:
        height = max(1, BLOCK_VALUES // width)
        tagged_df = df.withColumn("_part", F.spark_partition_id())
        partition_sizes = dict(sorted(tagged_df.groupBy("_part").count().collect()))
        *offsets, num_blocks = accumulate(
            (math.ceil(size / height) for size in partition_sizes.values()), initial=0
        )
        partition_offsets = dict(zip(partition_sizes, offsets))

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for local_index, table in enumerate(_rebatch(batches, height)):
                yield _block_row(
                    partition_offsets[table["_part"][0].as_py()] + local_index,
                    to_matrix(table),
                )

        return cls(
            tagged_df.mapInArrow(pack_blocks, BLOCK_SCHEMA), num_blocks, height, width
        )

    @property
    def lanes(self) -> int:
        """The number of block columns. A multiplication runs ``lanes**2`` tasks."""
        return math.ceil(math.sqrt(self.count / BLOCKS_PER_TASK))

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``. Each lane pair yields a partial sum over its shared row blocks."""
        product = (
            self._in_lanes(F.col("number"))
            .transpose()
            .multiply(self._in_lanes(quotient("number", self.lanes)))
        )
        cells_df = _extract_blocks(product).select(
            F.posexplode("values").alias("cell", "part")
        )
        sums = cells_df.groupBy("cell").agg(F.sum("part")).toArrow().sort_by("cell")
        product.blocks.cleanShuffleDependencies()
        return sums[1].to_numpy().reshape(self.width, self.width)

    def times(
        self,
        factor: np.ndarray,
        to_batch: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Right-multiply the panel by a small matrix, replicated once per lane, and materialize the result.

        ``to_batch`` converts each output block to an Arrow record batch matching ``schema``.
        """

        def replicate_factor(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _block_row(lane, factor)
                for batch in batches
                for lane in batch["id"].to_pylist()
            )

        def unpack_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                order = "C" if block["isTransposed"].as_py() else "F"
                yield to_batch(
                    block["values"]
                    .values.to_numpy()
                    .reshape(block["numRows"].as_py(), -1, order=order)
                )

        factor_df = self.blocks.sparkSession.range(
            self.lanes, numPartitions=1
        ).mapInArrow(replicate_factor, BLOCK_SCHEMA)
        block_diagonal = _block_matrix(
            factor_df, F.col("number"), factor.shape, (self.lanes, self.lanes)
        )
        product = self._in_lanes(F.col("number")).multiply(block_diagonal)
        result_df = materialize_as_parquet(
            _extract_blocks(product).mapInArrow(unpack_blocks, schema)
        )
        product.blocks.cleanShuffleDependencies()
        return result_df

    def _in_lanes(self, lane_key: Column) -> BlockMatrix:
        # A multiplication's task count is capped by its operands' partition counts, so pad with empty partitions.
        num_tasks = self.lanes**2
        empty_df = (
            self.blocks.sparkSession.range(num_tasks, numPartitions=num_tasks)
            .filter("id < 0")
            .toDF("number")
        )
        padded_df = self.blocks.unionByName(empty_df, allowMissingColumns=True)
        return _block_matrix(
            padded_df,
            lane_key % self.lanes,
            (self.height, self.width),
            (self.count, self.lanes),
        )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for table in (pa.Table.from_batches([batch]) for batch in batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None and len(buffer):
        yield buffer


def _block_row(number: int, matrix: np.ndarray) -> pa.RecordBatch:
    """Serialize a dense matrix as a single ``BLOCK_SCHEMA`` row, in column-major order."""
    height, width = (pa.array([size], pa.int32()) for size in matrix.shape)
    dense_type = pa.array([1], pa.int8())
    nulls = pa.nulls(1, pa.list_(pa.int32()))
    fields = [
        dense_type,
        height,
        width,
        nulls,
        nulls,
        as_list_array(matrix.T.reshape(1, -1)),
        pa.array([False]),
    ]
    block = pa.StructArray.from_arrays(fields, MatrixUDT.sqlType().names)
    return pa.record_batch({"number": pa.array([number], pa.int64()), "block": block})


# Call the JVM directly: BlockMatrix makes the same two calls through a Python RDD, which would pickle every value.
def _block_matrix(
    blocks_df: DataFrame,
    block_col: Column,
    shape: tuple[int, int],
    grid: tuple[int, int],
) -> BlockMatrix:
    indexed_df = blocks_df.select(F.struct("number", block_col), "block")
    java_matrix = callMLlibFunc(
        "createBlockMatrix", indexed_df, *shape, grid[0] * shape[0], grid[1] * shape[1]
    )
    return BlockMatrix(java_matrix, *shape)


def _extract_blocks(matrix: BlockMatrix) -> DataFrame:
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", matrix._java_matrix_wrapper._java_model
    ).toDF("place", "block")
    return blocks_df.select(F.unwrap_udt("block").alias("block")).select("block.*")
