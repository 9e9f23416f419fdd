"""Read Parquet input tables and create small DataFrames from in-memory values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.functions.columns import ColumnLike

# Deduplication key for each table with at-least-once delivery.
DEDUP_KEYS = {
    "assistant_requests": "request_id",
    "bank_customers": "customer_id",
    "card_payments": "payment_id",
    "paper_hits": "hit_id",
    "patients": "patient_id",
    "site_readings": "reading_id",
    "store_weeks": "record_id",
    "student_forms": "form_id",
    "subscribers": "customer_id",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all rows of an input table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_deduplicated(
    spark: SparkSession, data_dir: str, table_name: str, *columns: ColumnLike
) -> DataFrame:
    """Read the table's key and the given columns, dropping duplicate rows.

    Only these columns are shuffled, and since all are grouping keys, later filters are still pushed down to the scan.
    """
    return (
        read_table(spark, data_dir, table_name)
        .select(DEDUP_KEYS[table_name], *columns)
        .distinct()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions, ahead of expensive per-row work.

    Streams are always repartitioned because the partition count of a micro-batch is not known in advance.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.isStreaming or df.rdd.getNumPartitions() < parallelism
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing strings as DDL."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so scanning it does not start a Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
