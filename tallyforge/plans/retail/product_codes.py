"""Dictionary encoding of product IDs, fitted on older ratings, with fallback codes for unseen products."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.operators.dictionary import build_dictionary, unseen_code
from tallyforge.sources.store import publish_tables
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize, resolve_output_dir

TRAINING_CUTOFF = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
UNSEEN_POLICIES = ("zero", "middle", "minus_one")


@job
def category_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: datetime.datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Encode every product under each unseen-value policy. The saved dictionary can also be used for decoding."""
    ratings = read_table(spark, data_dir, "ratings").filter(
        F.col("product_id").isNotNull()
    )
    products = materialize(
        ratings.groupBy("product_id").agg(F.min("rated_epoch").alias("first_rated"))
    )
    training_products = products.filter(
        F.col("first_rated") < int(before.timestamp())
    ).select("product_id")
    root = resolve_output_dir(spark, "category_encoding", output_dir)
    version_dir = publish_tables(
        spark, root, {"dictionary": build_dictionary(training_products, "product_id")}
    )
    dictionary = spark.read.parquet(f"{version_dir}/dictionary")
    num_codes = dictionary.count()
    codes = (
        F.coalesce("code", F.lit(unseen_code(policy, num_codes))).alias(
            f"code_or_{policy}"
        )
        for policy in UNSEEN_POLICIES
    )
    encoded = products.join(dictionary, "product_id", "left")
    return encoded.select("product_id", F.col("code").isNotNull().alias("seen"), *codes)
