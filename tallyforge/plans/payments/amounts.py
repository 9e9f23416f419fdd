"""Payment amount distributions and payment sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.hashing import DEFAULT_SEED
from tallyforge.operators.quantiles import approx_percentiles
from tallyforge.operators.sampling import sample
from tallyforge.operators.statistics import box_stats, distribution
from tallyforge.plans.payments.expenses import OTHER_CATEGORY
from tallyforge.sources.tables import read_deduplicated, read_table, union_all

HISTOGRAM_BINS = 30
PERCENTILES = (20, 25, 50, 75, 80)


def _bin_amounts(payments: DataFrame) -> DataFrame:
    bins = distribution(payments, "amount", HISTOGRAM_BINS)
    return bins.selectExpr(
        "bin", "midpoint", "frequency AS payments", "round(density, 12) AS density"
    )


@job
def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of payment amounts, with a smoothed density estimate at each bin's midpoint."""
    return _bin_amounts(read_deduplicated(spark, data_dir, "card_payments", "amount"))


@job
def amount_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount histogram and density per fraud label, each with its own range and bandwidth."""
    payments = read_deduplicated(spark, data_dir, "card_payments", "is_fraud", "amount")
    return union_all(
        _bin_amounts(payments.filter(F.col("is_fraud") == label)).select(
            F.lit(label).alias("is_fraud"), "*"
        )
        for label in (0, 1)
    )


@job
def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of payment amounts per fraud label."""
    stats = box_stats(
        read_deduplicated(spark, data_dir, "card_payments", "is_fraud", "amount"),
        "amount",
        "is_fraud",
    )
    return stats.withColumnRenamed("size", "payments")


@job
def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per category using a single-pass sketch."""
    payments = read_deduplicated(
        spark, data_dir, "card_payments", "category", "amount"
    ).fillna({"category": OTHER_CATEGORY})
    estimates = approx_percentiles(payments, "amount", PERCENTILES, ["category"])
    return estimates.selectExpr("category", "percentile", "size AS payments", "amount")


@job
def repeatable_sample(
    spark: SparkSession, data_dir: str, count: int = 30_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``count`` payments in random order. The result is deterministic for a given seed."""
    payments = read_table(spark, data_dir, "card_payments").select(
        "payment_id", "category"
    )
    return sample(payments, ["payment_id"], count, seed).select(
        "position", "payment_id", "category"
    )
