"""Validate streaming customer records, score them with the saved churn model and assign risk levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.catalog import job
from tallyforge.learning.recipe import Model
from tallyforge.learning.training import ensure_trained
from tallyforge.plans.telecom.churn import CHURN
from tallyforge.plans.telecom.churn_scoring import validate_requests, score_requests
from tallyforge.sources.tables import spread
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    await_queries,
    replay_table,
    start_append_stream,
)
from tallyforge.workspace import resolve_output_dir

RECORD_SCHEMA = (
    "customer_id string, gender string, contract string, internet_service string, payment_method string, "
    "senior_citizen int, tenure int, monthly_charges double, total_charges string"
)
SCORED_SCHEMA = "customer_id string, probability double, risk_level string"


def start_churn_scoring(
    records_df: DataFrame, model_dir: str, root: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append scored records to ``<root>/scored``, and invalid ones with a rejection reason to ``<root>/rejected``."""
    model = Model.load(records_df.sparkSession, CHURN, model_dir)
    scored_df = (
        score_requests(spread(records_df), model, reorder=True)
        .filter("is_valid")
        .drop("is_valid", "errors")
    )
    reason = F.concat(F.lit("missing or unreadable: "), "errors").alias("reason")
    rejected_df = (
        validate_requests(records_df)
        .filter(~F.col("is_valid"))
        .select(*records_df.columns, reason)
    )
    return [
        start_append_stream(scored_df, root, "scored", trigger),
        start_append_stream(rejected_df, root, "rejected", trigger),
    ]


@job
def churn_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Stream all subscriber records and return the churn risk for each valid record.

    If ``model_dir`` is omitted, a model is batch-trained on the first run, before the stream starts.
    """
    root = resolve_output_dir(spark, "churn_stream_scoring", output_dir)
    model_dir = model_dir or ensure_trained(CHURN, spark, data_dir, f"{root}/model")
    await_queries(
        start_churn_scoring(
            replay_table(spark, data_dir, "subscribers", RECORD_SCHEMA, root),
            model_dir,
            root,
        )
    )
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{root}/scored")
