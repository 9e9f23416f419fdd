"""Helpers for reading file streams and writing them to tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.changes import latest_per_key, upsert
from tallyforge.sources.store import AppendTable, VersionedDirectory
from tallyforge.sources.tables import to_struct_type, read_table, table_path
from tallyforge.workspace import materialize

Trigger = Mapping[str, object]
# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}
REPLAY_BATCHES = 3
# Most streams keep state for every key they have seen, so store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``source_dir`` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    root: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an input table as a stream of about ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first staged, once, as smaller files under ``root``.
    """
    df = read_table(spark, data_dir, name)
    source_dir = table_path(data_dir, name)
    staging = VersionedDirectory(spark, f"{root}/inbox")
    if len(df.inputFiles()) < num_batches and not staging.published():
        with staging.publish() as version_dir:
            writer = df.select(*to_struct_type(schema).names).write
            writer.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(version_dir)
    if staging.published():
        source_dir = staging.latest()
    file_count = len(spark.read.schema(schema).parquet(source_dir).inputFiles())
    return read_parquet_stream(
        spark, source_dir, schema, math.ceil(file_count / num_batches)
    )


def read_table_stream(table: AppendTable) -> DataFrame:
    """Read the files appended to a table as a stream."""
    return table.spark.readStream.schema(table.schema).parquet(
        f"{table.versions.root}/[0-9]*"
    )


def replay_in_order(
    df: DataFrame,
    schema: str,
    order_col: str,
    root: str,
    process_stream: Callable[[DataFrame], None],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Append ``df`` to ``<root>/inbox`` in ascending ranges of an integer column, keeping equal values in one batch.

    After each append, ``process_stream`` consumes the pending data. Appends are idempotent across reruns.
    """
    staging_table = AppendTable(df.sparkSession, f"{root}/inbox", schema)
    low, high = df.agg(F.min(order_col), F.max(order_col)).fillna(0).first()
    bounds = [
        low + (high + 1 - low) * batch_id // num_batches
        for batch_id in range(num_batches + 1)
    ]
    for batch_id, (start, end) in enumerate(zip(bounds, bounds[1:])):
        staging_table.append(
            df.filter(F.col(order_col).between(start, end - 1)), batch_id
        )
        process_stream(read_table_stream(staging_table))


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    Uses the RocksDB state store unless the session configures another provider.
    """
    for name, value in ROCKSDB_STATE_SETTINGS.items():
        if stream.sparkSession.conf.get(name, None) is None:
            stream.sparkSession.conf.set(name, value)
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def start_append_stream(
    stream: DataFrame, root: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``<root>/<name>``."""
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{root}/checkpoints/{name}"
    )
    return writer.trigger(**trigger).start(f"{root}/{name}")


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An update writes only the rows that changed. Every ``rewrite_every``-th batch writes a full snapshot, so
    readers never have to scan earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        rewrite_every: int = 50,
    ):
        self.keys = keys
        self.rewrite_every = rewrite_every
        self.changes = AppendTable(spark, root, f"{schema}, batch long")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's new and changed rows. A redelivered batch is not written again."""
        published = self.changes.versions.published()
        if batch_id in published:
            # A stateful query commits its state only when all rows of the batch are read.
            batch_df.write.format("noop").mode("append").save()
            return
        if published and batch_id % self.rewrite_every == 0:
            batch_df = upsert(self.read(), materialize(batch_df), self.keys)
        self.changes.append(batch_df.withColumn("batch", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_ids = (
            batch_id
            for batch_id in self.changes.versions.published()
            if batch_id % self.rewrite_every == 0
        )
        return latest_per_key(
            self.changes.read(since=max(snapshot_ids, default=0)), self.keys, ["batch"]
        ).drop("batch")
