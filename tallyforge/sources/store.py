"""Atomic, versioned writes to plain directories.

Each write goes to a new version directory and is committed by creating a marker file. Overwriting an output
therefore deletes nothing: readers switch to the newer version, and failed writes are never visible.
Assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.columns import ColumnLike
from tallyforge.operators.ordering import number_rows
from tallyforge.parallel import run_concurrently
from tallyforge.sources import files
from tallyforge.sources.tables import to_struct_type, create_small_dataframe

MARKER_DIR = "_published"


@dataclass(frozen=True)
class VersionedDirectory:
    """A root directory with one numbered subdirectory per version."""

    spark: SparkSession
    root: str

    def published(self) -> dict[int, str]:
        """Return the committed directories keyed by version, in ascending order."""
        names = files.list_names(self.spark, f"{self.root}/{MARKER_DIR}")
        return {int(name.partition("-")[0]): f"{self.root}/{name}" for name in names}

    def latest(self, label: str = "output") -> str:
        """Return the latest committed directory. ``label`` names the output in the error raised if none exists."""
        published = self.published()
        if not published:
            raise FileNotFoundError(f"No {label} has been saved under {self.root}")
        return published[max(published)]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an exception."""
        if version is None:
            version = max(self.published(), default=0) + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        files.write_json(
            self.spark, f"{self.root}/{MARKER_DIR}/{name}", {"version": version}
        )


class _Table:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.schema = to_struct_type(schema)
        self.versions = VersionedDirectory(spark, root)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, version: int | None = None) -> None:
        conformed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        with self.versions.publish(version) as version_dir:
            conformed_df.write.parquet(version_dir)


class SnapshotTable(_Table):
    """A table that is fully overwritten on each write. It is empty until the first write."""

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._read(list(self.versions.published().values())[-1:])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows)


class AppendTable(_Table):
    """An append-only table. It is empty until the first write."""

    def read(self, since: int = 0) -> DataFrame:
        """Read all committed versions, or only those from version ``since`` onward."""
        return self._read(
            [
                path
                for version, path in self.versions.published().items()
                if version >= since
            ]
        )

    def not_yet_stored(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not already in the table, so reruns do not append duplicates."""
        return (
            rows.join(self.read(), list(keys), "left_anti")
            if self.versions.published()
            else rows
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Passing a ``batch_id`` makes the write idempotent."""
        if batch_id is None or batch_id not in self.versions.published():
            self._write(rows, batch_id)

    def append_numbered(
        self, rows: DataFrame, id_column: str, order_by: Sequence[ColumnLike]
    ) -> None:
        """Append rows with consecutive IDs in the given order, continuing from the highest stored ID."""
        max_id = self.read().agg(F.max(id_column)).first()[0] or 0
        numbered_df = number_rows(rows, order_by, name=id_column)
        self.append(numbered_df.withColumn(id_column, F.col(id_column) + max_id))


def write_tables(directory: str, tables: Mapping[str, DataFrame]) -> None:
    """Write each table as Parquet to a new subdirectory named after it."""
    if tables:
        spark = next(iter(tables.values())).sparkSession
        run_concurrently(
            spark,
            (
                partial(df.write.parquet, f"{directory}/{name}")
                for name, df in tables.items()
            ),
        )


def publish_tables(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> str:
    """Atomically publish a new version of a set of related tables and return its directory."""
    with VersionedDirectory(spark, root).publish() as version_dir:
        write_tables(version_dir, tables)
    return version_dir


def read_published(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read one table from the latest version published under ``root``."""
    return spark.read.parquet(
        f"{VersionedDirectory(spark, root).latest(table_name)}/{table_name}"
    )
