"""Customer spending summaries, monthly snapshots and budget alerts. Refunds count as negative amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.arrays import array_sum, merge_maps
from tallyforge.functions.columns import first_match
from tallyforge.functions.dates import weekday_name, year_month
from tallyforge.functions.numeric import round_to_cents, finite, is_finite
from tallyforge.sources.store import VersionedDirectory
from tallyforge.sources.tables import read_deduplicated, create_small_dataframe
from tallyforge.workspace import resolve_output_dir

NAMED_CATEGORIES = (
    "groceries",
    "dining out",
    "transportation",
    "utilities",
    "entertainment",
    "shopping",
    "health",
)
OTHER_CATEGORY = "others"
SNAPSHOT_SCHEMA = "customer_id long, months map<string, map<string, double>>"

SPEND_LIMIT = 1_000
ASSUMED_INCOME = 50_000.0
NEAR_INCOME_RATIO = 0.8


def filter_valid_expenses(payments: DataFrame) -> DataFrame:
    """Keep payments that have a customer ID, a timestamp and a finite amount."""
    return payments.filter(
        F.col("customer_id").isNotNull()
        & F.col("paid_at").isNotNull()
        & is_finite("amount")
    )


def _load_expenses(spark: SparkSession, data_dir: str, extra_col: str) -> DataFrame:
    return filter_valid_expenses(
        read_deduplicated(
            spark,
            data_dir,
            "card_payments",
            "customer_id",
            "paid_at",
            "amount",
            extra_col,
        )
    )


@job
def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total, largest expense, most frequent category with its spend share, and Sunday spend."""
    per_category = (
        _load_expenses(spark, data_dir, "category")
        .groupBy(
            "customer_id",
            F.coalesce("category", F.lit(OTHER_CATEGORY)).alias("category"),
        )
        .agg(
            F.count("*").alias("expenses"),
            F.sum("amount").alias("total"),
            F.max("amount").alias("largest"),
            F.sum(
                F.when(weekday_name("paid_at") == "Sunday", F.col("amount")).otherwise(
                    0.0
                )
            ).alias("sunday"),
        )
    )
    top_category = F.min(F.struct(-F.col("expenses"), "category", "total"))
    total = round_to_cents(F.sum("total"))
    return per_category.groupBy("customer_id").agg(
        F.sum("expenses").alias("expenses"),
        total.alias("total"),
        F.greatest(F.max("largest"), F.lit(0.0)).alias("largest"),
        top_category["category"].alias("top_category"),
        F.try_divide(100 * round_to_cents(top_category["total"]), total).alias(
            "top_category_pct"
        ),
        round_to_cents(F.sum("sunday")).alias("sunday_total"),
    )


@job
def expense_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by customer and category, with each category's percentage of the customer's total."""
    per_category = (
        _load_expenses(spark, data_dir, "category")
        .groupBy(
            "customer_id",
            F.coalesce("category", F.lit(OTHER_CATEGORY)).alias("category"),
        )
        .agg(
            F.count("*").alias("expenses"),
            round_to_cents(F.sum("amount")).alias("total"),
        )
    )
    customer_total = round_to_cents(
        F.sum("total").over(Window.partitionBy("customer_id"))
    )
    return per_category.withColumn(
        "share_pct", F.try_divide(100 * F.col("total"), customer_total)
    )


def save_snapshot(expenses: DataFrame, root: str) -> None:
    """Replace the snapshot, writing one JSON record per customer with totals nested by month and category."""
    category = F.coalesce("category", F.lit(OTHER_CATEGORY)).alias("category")
    records = (
        expenses.groupBy("customer_id", year_month("paid_at").alias("month"), category)
        .agg(F.sum("amount").alias("amount"))
        .repartition("customer_id")
        .groupBy("customer_id", "month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "amount"))).alias(
                "categories"
            )
        )
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "categories"))).alias(
                "months"
            )
        )
    )
    with VersionedDirectory(expenses.sparkSession, root).publish() as version_dir:
        records.write.json(version_dir)


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest snapshot, or return an empty DataFrame if none has been published."""
    versions = VersionedDirectory(spark, root)
    if not versions.published():
        return create_small_dataframe(spark, [], SNAPSHOT_SCHEMA)
    return spark.read.json(versions.latest(), SNAPSHOT_SCHEMA, mode="FAILFAST")


@job
def expense_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the nested snapshot and read it back with one row per customer and month and one column per category."""
    root = resolve_output_dir(spark, "expense_snapshot", output_dir)
    save_snapshot(_load_expenses(spark, data_dir, "category"), root)
    per_month = load_snapshot(spark, root).select(
        "customer_id", F.explode("months").alias("month", "sums")
    )
    zero_defaults = F.create_map(
        *(F.lit(item) for name in NAMED_CATEGORIES for item in (name, 0.0))
    )
    per_month = per_month.withColumn("sums", merge_maps(zero_defaults, "sums"))
    named_sums = {
        name.replace(" ", "_"): F.col("sums")[name] for name in NAMED_CATEGORIES
    }
    other_sums = F.map_filter("sums", lambda name, _: ~name.isin(*NAMED_CATEGORIES))
    sums = {
        **named_sums,
        OTHER_CATEGORY: array_sum(F.map_values(other_sums)),
        "total": array_sum(F.map_values("sums")),
    }
    return per_month.select(
        "customer_id",
        "month",
        *(round_to_cents(amount).alias(name) for name, amount in sums.items()),
    )


@job
def budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose latest batch exceeds the spend limit; label total spend as within, near or over income."""
    expenses = _load_expenses(spark, data_dir, "batch_no")
    per_batch = expenses.groupBy("customer_id", "batch_no").agg(
        F.sum("amount").alias("sum")
    )
    spending = per_batch.groupBy("customer_id").agg(
        F.max("batch_no").alias("latest_batch"),
        round_to_cents(F.max_by("sum", "batch_no")).alias("latest_total"),
        round_to_cents(F.sum("sum")).alias("total"),
    )
    incomes = read_deduplicated(spark, data_dir, "bank_customers", "annual_income")
    total = F.col("total")
    income = F.coalesce(finite("annual_income"), F.lit(ASSUMED_INCOME))
    status = first_match(
        [(total > income, "over"), (total > NEAR_INCOME_RATIO * income, "near")],
        "within",
    )
    return spending.join(incomes, "customer_id", "left").select(
        "customer_id",
        "latest_batch",
        "latest_total",
        (F.col("latest_total") > SPEND_LIMIT).alias("batch_alert"),
        total,
        income.alias("income"),
        status.alias("status"),
    )
