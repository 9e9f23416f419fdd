"""Aggregate streaming payments into daily and monthly spend per customer, routing late payments to a separate table.

Payments come in numbered source batches (``batch_no``), each of which should arrive whole. A day closes for all
customers with the first source batch that contains a payment made after that day's grace period has ended. Payments
for that day in later source batches are late.

Two streaming queries run in sequence. The first routes payments to an on-time or a late table: a watermark would drop
late rows silently, based on micro-batch boundaries rather than source batches. The second aggregates the on-time
table in daily event-time windows, and its watermark evicts a day's state exactly when the day closes.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.numeric import round_to_cents
from tallyforge.plans.payments.expenses import filter_valid_expenses
from tallyforge.sources import files
from tallyforge.sources.store import AppendTable, VersionedDirectory
from tallyforge.sources.tables import read_table, create_small_dataframe
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    KeyedTable,
    await_queries,
    read_table_stream,
    replay_in_order,
    start_foreach_batch,
)
from tallyforge.workspace import materialize, resolve_output_dir

PAYMENT_SCHEMA = "payment_id long, customer_id long, batch_no int, paid_at timestamp_ntz, amount double"
DAY_SCHEMA = "customer_id long, day date, payments long, total double"
MONTH_SCHEMA = "customer_id long, month date, payments long, total double"
ALLOWED_LATENESS_DAYS = 7

SECONDS_PER_DAY = 86_400
# The watermark starts at the Unix epoch, so shift event times forward 2,000 years to keep every date after it.
DAY_OFFSET = 5 * 146_097
NEVER_SENTINEL = 1 << 40


@dataclass(frozen=True)
class WatermarkState:
    """The earliest open day, in days since the Unix epoch, and the highest source batch number seen."""

    open_from: int = -NEVER_SENTINEL
    last_fetch: int = -NEVER_SENTINEL


class Ledger:
    """Tables under one root: ``on_time`` and ``late`` payments, and on-time totals in ``days`` and ``months``."""

    def __init__(
        self, spark: SparkSession, root: str, grace_days: int = ALLOWED_LATENESS_DAYS
    ):
        self.spark = spark
        self.root = root
        self.grace_days = grace_days
        self.on_time = AppendTable(spark, f"{root}/on_time", PAYMENT_SCHEMA)
        self.late = AppendTable(spark, f"{root}/late", PAYMENT_SCHEMA)
        self.days = KeyedTable(
            spark, f"{root}/days", DAY_SCHEMA, ["customer_id", "day"]
        )
        self.months = KeyedTable(
            spark, f"{root}/months", MONTH_SCHEMA, ["customer_id", "month"]
        )
        self.clocks = VersionedDirectory(spark, f"{root}/clock")

    def catch_up(self, payments_df: DataFrame) -> None:
        """Process all payments that have arrived since the last call, including after a shutdown or crash."""
        await_queries(
            [
                start_foreach_batch(
                    filter_valid_expenses(payments_df),
                    self._sort,
                    f"{self.root}/checkpoints/sorting",
                    AVAILABLE_NOW,
                )
            ]
        )
        await_queries(
            [
                start_foreach_batch(
                    self._daily_totals(),
                    self._store,
                    f"{self.root}/checkpoints/totals",
                    AVAILABLE_NOW,
                )
            ]
        )

    def clock(self, before_batch_id: int = NEVER_SENTINEL) -> WatermarkState:
        """Return the current watermark state, or the state at the start of the given micro-batch."""
        state_dirs = [
            path
            for batch_id, path in self.clocks.published().items()
            if batch_id < before_batch_id
        ]
        return (
            WatermarkState(
                **files.read_json(self.spark, f"{state_dirs[-1]}/clock.json")
            )
            if state_dirs
            else WatermarkState()
        )

    def statement(self) -> DataFrame:
        """Return on-time and late spend per customer and day, with the monthly total and an ``is_closed`` flag."""
        late_aggs = (
            F.count("*").alias("late_payments"),
            F.sum("amount").alias("late_total"),
        )
        late_df = self.late.read().groupBy("customer_id", _day()).agg(*late_aggs)
        monthly_df = self.months.read().select(
            "customer_id", "month", F.col("total").alias("month_total")
        )
        daily_df = (
            self.days.read()
            .join(late_df, ["customer_id", "day"], "full")
            .select("*", _month())
        )
        totals_df = (
            daily_df.join(monthly_df, ["customer_id", "month"], "left")
            .drop("month")
            .fillna(0)
        )
        rounded_totals = {
            name: round_to_cents(name)
            for name in ("total", "late_total", "month_total")
        }
        return totals_df.withColumns(
            {**rounded_totals, "is_closed": F.unix_date("day") < self.clock().open_from}
        )

    def _sort(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = materialize(
            batch_df.distinct().withColumn("day_no", F.unix_date(_day()))
        )
        # Safe to collect: at most one row per calendar day.
        batch_ranges = sorted(
            payments_df.groupBy("day_no")
            .agg(F.min("batch_no"), F.max("batch_no"))
            .collect()
        )
        if not batch_ranges or batch_id in self.clocks.published():
            return
        state, (days, min_batch_nos, max_batch_nos) = (
            self.clock(batch_id),
            np.array(batch_ranges).T,
        )
        suffix_min_batch_nos = np.append(
            np.minimum.accumulate(min_batch_nos[::-1])[::-1], NEVER_SENTINEL
        )
        closing_batch_nos = suffix_min_batch_nos[
            np.searchsorted(days, days + self.grace_days + 1)
        ]
        cutoffs = zip(
            days.tolist(),
            np.where(
                days < state.open_from, -NEVER_SENTINEL, closing_batch_nos
            ).tolist(),
        )
        with_cutoff_df = payments_df.join(
            F.broadcast(
                create_small_dataframe(
                    self.spark, cutoffs, "day_no int, closed_by long"
                )
            ),
            "day_no",
        )

        late_df = with_cutoff_df.filter("batch_no > closed_by")
        if min_batch_nos.min() <= state.last_fetch:
            # Only a redelivered source batch can contain duplicates of stored payments.
            late_df = self.late.not_yet_stored(
                self.on_time.not_yet_stored(late_df, ["payment_id"]), ["payment_id"]
            )
        self.late.append(late_df, batch_id)
        self.on_time.append(with_cutoff_df.filter("batch_no <= closed_by"), batch_id)
        first_open_day = max(state.open_from, int(days[-1]) - self.grace_days)
        new_state = WatermarkState(
            first_open_day, max(state.last_fetch, int(max_batch_nos.max()))
        )
        with self.clocks.publish(batch_id) as state_dir:
            files.write_json(self.spark, f"{state_dir}/clock.json", asdict(new_state))

    def _daily_totals(self) -> DataFrame:
        """Aggregate on-time payments by customer and day. Event times are set to noon to keep the watermark at midnight."""
        noon = F.timestamp_seconds(
            (F.unix_date(_day()).cast("long") + DAY_OFFSET) * SECONDS_PER_DAY
            + SECONDS_PER_DAY // 2
        )
        return (
            read_table_stream(self.on_time)
            .select("payment_id", "customer_id", "amount", _day(), noon.alias("noon"))
            .withWatermark("noon", f"{24 * self.grace_days + 12} hours")
            .dropDuplicates(["payment_id", "noon"])
            .groupBy(F.window("noon", "1 day"), "customer_id", "day")
            .agg(F.count("*").alias("payments"), F.sum("amount").alias("total"))
            .drop("window")
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(updates_df)
        first_month = updates_df.agg(F.min(_month())).first()[0]
        if first_month is None:
            return
        self.days.update(updates_df, batch_id)
        recent_df = (
            self.days.read().filter(F.col("day") >= first_month).select("*", _month())
        )
        affected_df = recent_df.join(
            updates_df.select("customer_id", _month()),
            ["customer_id", "month"],
            "left_semi",
        )
        monthly_aggs = (F.sum(name).alias(name) for name in ("payments", "total"))
        self.months.update(
            affected_df.groupBy("customer_id", "month").agg(*monthly_aggs), batch_id
        )


def _day() -> Column:
    return F.to_date("paid_at").alias("day")


def _month() -> Column:
    return F.trunc("day", "month").alias("month")


@job
def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_days: int = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Stream all card payments in source batch order and return each customer's on-time and late daily spend."""
    root = resolve_output_dir(spark, "stream_daily_close", output_dir)
    ledger = Ledger(spark, root, grace_days)
    replay_in_order(
        read_table(spark, data_dir, "card_payments"),
        PAYMENT_SCHEMA,
        "batch_no",
        root,
        ledger.catch_up,
    )
    return ledger.statement()
