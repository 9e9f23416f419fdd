"""Maintain the inventory table from a request log and run stock queries against it."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.bands import count_edges_below
from tallyforge.functions.dates import epoch_seconds
from tallyforge.operators.changes import PUT, latest_per_key, merge, upsert
from tallyforge.operators.select_text import run_select
from tallyforge.sources.store import SnapshotTable
from tallyforge.sources.tables import read_deduplicated
from tallyforge.workspace import materialize, resolve_output_dir

PRODUCT_FIELDS = (
    "product_name string, category string, quantity int, price double, stocked_on date"
)
INVENTORY_SCHEMA = f"product_id long, {PRODUCT_FIELDS}"
REQUEST_SCHEMA = (
    f"request_id long, ts timestamp_ntz, command string, {INVENTORY_SCHEMA}"
)
KEY_COLUMNS = ["product_id"]
REQUEST_ORDER = ["ts", "request_id"]
REPLAY_BATCHES = 3

STOCK_BY_CATEGORY_SQL = """
WITH stock AS (
    SELECT coalesce(category, 'Unknown') AS category, quantity, stocked_on,
           CASE WHEN abs(price) < double('inf') THEN price END AS price
    FROM inventory
)
SELECT category,
       count(*) AS products,
       coalesce(sum(quantity), 0) AS units,
       coalesce(sum(quantity * price), 0) AS stock_value,
       count_if(quantity < :low_quantity AND price < :low_price) AS low_stock,
       count_if(stocked_on > :recent_after) AS recent
FROM stock
GROUP BY category
"""
STOCK_THRESHOLDS = {
    "low_quantity": 50,
    "low_price": 500,
    "recent_after": datetime.date(2023, 5, 1),
}


def read_inventory_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated inventory requests, flattening the product struct into columns."""
    requests = read_deduplicated(
        spark,
        data_dir,
        "assistant_requests",
        "app",
        "ts",
        "command",
        "product_id",
        "product.*",
    )
    return requests.filter(F.col("app") == "inventory").drop("app")


def _is_incomplete_put() -> Column:
    return F.col("command").eqNullSafe(PUT) & (
        F.col("product_id").isNull() | F.col("product_name").isNull()
    )


def _get_latest_puts(requests: DataFrame) -> DataFrame:
    valid_puts = requests.filter((F.col("command") == PUT) & ~_is_incomplete_put())
    return latest_per_key(valid_puts, KEY_COLUMNS, REQUEST_ORDER).drop(
        *REQUEST_ORDER, "command"
    )


class Inventory:
    """Manages the ``products`` table and a ``rejected`` table of puts with a missing product ID or name.

    Each batch of requests is applied atomically, and reapplying the latest batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.products = SnapshotTable(spark, f"{root}/products", INVENTORY_SCHEMA)
        self.rejected = SnapshotTable(spark, f"{root}/rejected", REQUEST_SCHEMA)

    def upsert(self, batch: DataFrame) -> None:
        """Upsert full product rows from a batch's puts, ignoring all other requests."""
        self._set_aside(batch)
        self.products.replace(
            upsert(self.products.read(), _get_latest_puts(batch), KEY_COLUMNS)
        )

    def merge(self, batch: DataFrame) -> None:
        """Apply a batch's puts, patches and deletes in request order."""
        self._set_aside(batch)
        changes = batch.filter(F.col("product_id").isNotNull() & ~_is_incomplete_put())
        self.products.replace(
            merge(self.products.read(), changes, KEY_COLUMNS, "command", REQUEST_ORDER)
        )

    def select(
        self, query: str, arguments: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SELECT query against the ``inventory`` table."""
        return run_select(query, {"inventory": self.products.read()}, arguments)

    def _set_aside(self, batch: DataFrame) -> None:
        self.rejected.replace(
            upsert(
                self.rejected.read(), batch.filter(_is_incomplete_put()), ["request_id"]
            )
        )


def replay_in_batches(
    requests: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Split a request log by timestamp into batches of roughly equal size and apply them chronologically."""
    request_log = materialize(requests)
    event_time = epoch_seconds("ts")
    quantiles = [(batch_index + 1) / num_batches for batch_index in range(num_batches)]
    upper_bounds = (
        request_log.agg(F.percentile_approx(event_time, quantiles)).first()[0] or []
    )
    for batch_index in range(num_batches):
        apply_batch(
            request_log.filter(
                count_edges_below(event_time, upper_bounds[:-1]) == batch_index
            )
        )


@job
def inventory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all logged puts in batches and return the resulting inventory."""
    inventory = Inventory(
        spark, resolve_output_dir(spark, "inventory_upsert", output_dir)
    )
    replay_in_batches(
        read_inventory_requests(spark, data_dir).filter(F.col("command") == PUT),
        inventory.upsert,
    )
    return inventory.products.read()


@job
def inventory_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all logged puts, patches and deletes in batches and return the resulting inventory."""
    inventory = Inventory(
        spark, resolve_output_dir(spark, "inventory_merge", output_dir)
    )
    replay_in_batches(read_inventory_requests(spark, data_dir), inventory.merge)
    return inventory.products.read()


@job
def inventory_stock_report(
    spark: SparkSession,
    data_dir: str,
    select: str = STOCK_BY_CATEGORY_SQL,
    arguments: Mapping[str, Any] = STOCK_THRESHOLDS,
) -> DataFrame:
    """Run a SELECT query against ``inventory``, which holds the latest valid put for each product.

    The default query reports product count, units, stock value, low stock and recent additions per category.
    """
    return run_select(
        select,
        {"inventory": _get_latest_puts(read_inventory_requests(spark, data_dir))},
        arguments,
    )
