"""Exploratory analysis of the customer table: profiling, missing values, outliers, ranking and correlations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyforge.catalog import job
from tallyforge.functions.bands import (
    chunk_number,
    count_edges_below,
    rank_bin,
    assign_tier,
    width_bin,
)
from tallyforge.learning.preparation import (
    Derive,
    Impute,
    ImputeText,
    Preparation,
    Scale,
)
from tallyforge.operators import statistics
from tallyforge.operators.ordering import running_totals
from tallyforge.operators.quantiles import QUARTILES, column_quantiles
from tallyforge.operators.schema import columns_of_type
from tallyforge.parallel import run_concurrently
from tallyforge.plans.banking.portfolio import ACCOUNT_COLUMNS, accounts
from tallyforge.sources.store import VersionedDirectory, publish_tables
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize, resolve_output_dir

MEASURES = (*ACCOUNT_COLUMNS, "age")


@job
def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw table's numeric account columns, and publish column examples and string value counts."""
    raw_df = read_table(spark, data_dir, "bank_customers")
    reports = {
        "columns": statistics.column_examples(raw_df),
        "value_counts": statistics.value_counts(
            raw_df, columns_of_type(raw_df, StringType)
        ),
    }
    profile, duplicate_count, _ = run_concurrently(
        spark,
        [
            lambda: statistics.profile_numeric_columns(raw_df, MEASURES),
            lambda: statistics.count_duplicate_rows(raw_df),
            lambda: publish_tables(
                spark, resolve_output_dir(spark, "table_profile", output_dir), reports
            ),
        ],
    )
    return profile.withColumn("duplicate_rows", F.lit(duplicate_count).cast("long"))


def _scaling_input_columns() -> dict[str, Column]:
    return {
        "income_z": F.col("annual_income"),
        "balance_minmax": F.col("account_balance"),
    }


IMPUTE_AND_SCALE_STEPS = (
    Impute(("annual_income",), "mean", fallback=None),
    Impute(("account_balance",), "median", fallback=None),
    ImputeText(("profession",)),
    Derive(_scaling_input_columns),
    Scale(("income_z",), "standard"),
    Scale(("balance_minmax",), "minmax"),
)


def load_impute_and_scale(spark: SparkSession, output_dir: str) -> Preparation:
    """Load the statistics saved by ``impute_and_scale``, for use with ``apply`` on new rows or ``undo_scaling``."""
    return Preparation.load(
        spark,
        VersionedDirectory(spark, output_dir).latest("set of statistics"),
        IMPUTE_AND_SCALE_STEPS,
    )


@job
def impute_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute income (mean), balance (median) and profession (mode), scale the numeric columns, and save the statistics."""
    customers = materialize(
        accounts(spark, data_dir, ["annual_income", "account_balance", "profession"])
    )
    preprocessor = Preparation.fit(IMPUTE_AND_SCALE_STEPS, customers)
    with VersionedDirectory(
        spark, resolve_output_dir(spark, "impute_and_scale", output_dir)
    ).publish() as folder:
        preprocessor.save(spark, folder)
    scaled_df = preprocessor.apply(
        customers.withColumn("was_filled", F.col("annual_income").isNull())
    )
    # A mean-imputed income has a z-score of exactly 0, but the recomputed mean may differ by floating-point error.
    is_mean_imputed = F.col("was_filled") & F.col("income_z").isNotNull()
    return scaled_df.withColumn(
        "income_z", F.when(is_mean_imputed, 0.0).otherwise(F.col("income_z"))
    ).drop("was_filled")


@job
def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag balances outside the interquartile range (IQR), and loans that are outliers by the two-sigma or IQR rule."""
    columns = ["account_balance", "loan_amount"]
    customers = materialize(accounts(spark, data_dir, columns))
    quartiles = column_quantiles(customers, columns, [0.25, 0.75])
    mean, stddev = customers.agg(
        F.avg("loan_amount"), F.stddev_pop("loan_amount")
    ).first()
    balance, loan = map(F.col, columns)
    return customers.select(
        "customer_id",
        (~balance.between(*quartiles["account_balance"])).alias(
            "balance_outside_quartiles"
        ),
        (loan > (mean + 2 * stddev if stddev else math.inf)).alias(
            "loan_above_two_sigma"
        ),
        (
            ~loan.between(*statistics.iqr_bounds(*map(F.lit, quartiles["loan_amount"])))
        ).alias("loan_outside_fence"),
    )


@job
def balance_ranks_and_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by balance with a running total, and assign rank, quartile and equal-width bins."""
    balance = F.col("account_balance")
    customers = materialize(accounts(spark, data_dir, ["account_balance"]).dropna())
    columns_to_sum = {"position": F.lit(1), "running_total": balance}
    ranked_df, quantiles = run_concurrently(
        spark,
        [
            lambda: running_totals(
                customers,
                [balance, "customer_id"],
                columns_to_sum,
                totals={"size": "position"},
            ),
            lambda: column_quantiles(
                customers, ["account_balance"], [0, *QUARTILES, 1]
            ),
        ],
    )
    min_balance, *quartiles, max_balance = quantiles["account_balance"]
    return ranked_df.select(
        "customer_id",
        "position",
        "running_total",
        chunk_number("position", "size", 3).alias("chunk"),
        rank_bin("position", "size", 4).alias("rank_bin"),
        count_edges_below(balance, quartiles).alias("quartile_bin"),
        width_bin(balance, min_balance, max_balance, 4).alias("width_bin"),
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of numeric account columns, and rank each target's features by absolute correlation."""
    correlations = statistics.pairwise_relations(
        accounts(spark, data_dir, MEASURES), MEASURES
    )
    abs_correlation = F.abs("correlation")
    rank_window = Window.partitionBy("target").orderBy(
        abs_correlation.desc_nulls_last(), "feature"
    )
    return correlations.withColumns(
        {
            "strength": assign_tier(
                abs_correlation, {"strong": 0.7, "normal": 0.5}, "weak"
            ),
            "feature_rank": F.row_number().over(rank_window),
        }
    )
