"""Streaming aggregation of card payments into monthly spend per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.catalog import job
from tallyforge.functions.dates import year_month
from tallyforge.functions.numeric import round_to_cents
from tallyforge.plans.payments.expenses import SPEND_LIMIT, filter_valid_expenses
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    await_queries,
    replay_table,
    start_foreach_batch,
)
from tallyforge.workspace import resolve_output_dir

PAYMENT_SCHEMA = (
    "payment_id long, customer_id long, paid_at timestamp_ntz, amount double"
)
TOTALS_SCHEMA = (
    "customer_id long, month string, payments long, total double, alert boolean"
)


def monthly_totals_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of spend totals and alerts, keyed by customer and month."""
    return KeyedTable(spark, f"{root}/totals", TOTALS_SCHEMA, ["customer_id", "month"])


def start_spend_alerts(
    payments: DataFrame,
    root: str,
    limit: float = SPEND_LIMIT,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start a query that deduplicates payments by ID and updates ``monthly_totals_table`` after each micro-batch."""
    total = round_to_cents(F.sum("amount"))
    totals = (
        filter_valid_expenses(payments)
        .dropDuplicates(["payment_id"])
        .groupBy("customer_id", year_month("paid_at").alias("month"))
        .agg(
            F.count("*").alias("payments"),
            total.alias("total"),
            (total > limit).alias("alert"),
        )
    )
    table = monthly_totals_table(payments.sparkSession, root)
    return [
        start_foreach_batch(totals, table.update, f"{root}/checkpoints/totals", trigger)
    ]


@job
def stream_spend_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all card payments and return each customer's monthly spend, flagging totals above the limit."""
    root = resolve_output_dir(spark, "stream_spend_alerts", output_dir)
    await_queries(
        start_spend_alerts(
            replay_table(spark, data_dir, "card_payments", PAYMENT_SCHEMA, root), root
        )
    )
    return monthly_totals_table(spark, root).read()
