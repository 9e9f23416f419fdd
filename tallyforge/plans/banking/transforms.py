"""Account features derived with basic mathematical transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.bands import chunk_number_from_cuts
from tallyforge.functions.hashing import code_point_bucket
from tallyforge.functions.numeric import finite
from tallyforge.operators.series import with_running_product
from tallyforge.sources.tables import read_deduplicated

PROFESSION_BUCKETS = 10
# Exponent bounds that keep exp() from underflowing or overflowing a double.
EXPONENT_RANGE = (-700, 709)
CHUNK_CUTS = (3, 7)


def transform_accounts(
    accounts: DataFrame, cuts: Sequence[int] = CHUNK_CUTS
) -> DataFrame:
    """Compute root, log, power, hash bucket and running product features for distinct customers ordered by ID.

    Undefined results, such as the square root of a negative balance, are null. A new ``chunk`` starts
    after each row position in ``cuts``.
    """
    balance = finite("account_balance")
    txn_count = F.col("num_transactions")
    score = F.col("credit_score").cast("long")
    max_balance = accounts.agg(F.max(balance)).first()[0]
    ordered_df = with_running_product(
        accounts,
        txn_count,
        "product",
        ["customer_id"],
        magnitude="log",
        position="position",
    )
    return ordered_df.select(
        "customer_id",
        F.abs(balance).alias("balance_abs"),
        F.when(balance >= 0, F.sqrt(balance)).alias("balance_sqrt"),
        F.ln(balance).alias("balance_ln"),
        F.try_divide(balance, F.lit(max_balance).cast("double")).alias(
            "balance_of_max"
        ),
        (score * score).alias("score_squared"),
        F.when(txn_count.between(*EXPONENT_RANGE), F.exp(txn_count)).alias(
            "transactions_exp"
        ),
        code_point_bucket(PROFESSION_BUCKETS, "profession").alias("profession_bucket"),
        # A product of counts is an integer, so round off the floating-point error introduced by the logarithms.
        F.rint("product").alias("running_product"),
        F.col("log").alias("product_log10"),
        chunk_number_from_cuts("position", cuts).alias("chunk"),
    )


@job
def account_transforms(
    spark: SparkSession, data_dir: str, cuts: Sequence[int] = CHUNK_CUTS
) -> DataFrame:
    """Derive model features from each customer's balance, credit score, transaction count and profession."""
    columns = ("account_balance", "credit_score", "num_transactions", "profession")
    return transform_accounts(
        read_deduplicated(spark, data_dir, "bank_customers", *columns), cuts
    )
