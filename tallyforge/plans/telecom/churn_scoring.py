"""Score churn requests on a subset of the saved model's features, flagging invalid rows instead of failing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.bands import risk_tier
from tallyforge.functions.columns import recode
from tallyforge.functions.numeric import parse_number
from tallyforge.learning.recipe import Model
from tallyforge.learning.training import ensure_trained
from tallyforge.operators.cleaning import validate
from tallyforge.operators.schema import require_columns
from tallyforge.plans.telecom.churn import CATEGORIES, CHURN, NUMBERS
from tallyforge.sources.csv_files import CsvLayout, read_csv_text, write_csv
from tallyforge.sources.store import VersionedDirectory
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize, resolve_output_dir

REQUEST_CATEGORICAL_COLUMNS = (
    "gender",
    "contract",
    "internet_service",
    "payment_method",
)
REQUEST_COLUMNS = (*REQUEST_CATEGORICAL_COLUMNS, *NUMBERS)
RESULT_COLUMNS = ("prediction", "churn_pct", "retention_pct", "risk_level")
FALLBACK_ACTION = "Review by hand"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and an ``errors`` column listing the numeric fields that are missing or unparseable."""
    require_columns(requests, REQUEST_COLUMNS)
    return validate(
        requests, {name: parse_number(name).isNotNull() for name in NUMBERS}
    )


def score_requests(
    requests: DataFrame, model: Model, reorder: bool = False
) -> DataFrame:
    """Add ``is_valid`` and ``errors``, plus the churn ``probability`` and ``risk_level`` for valid requests.

    Requests supply only eight of the model's features; the one-hot indicators for the rest stay 0. Supports
    batch and streaming DataFrames. Setting ``reorder`` is faster but may change the row order.
    """
    missing_cols = (
        F.lit(None).cast("string").alias(name)
        for name in CATEGORIES
        if name not in REQUEST_CATEGORICAL_COLUMNS
    )
    inputs = validate_requests(requests).select(
        F.struct("*").alias("request"), *REQUEST_COLUMNS, *missing_cols
    )
    output_cols = (
        F.when(F.col("request.is_valid"), F.col(name)).alias(name)
        for name in ("probability", "risk_level")
    )
    return model.score(inputs, reorder).select("request.*", *output_cols)


def score_upload(
    spark: SparkSession,
    model_dir: str,
    input_path: str,
    output_path: str,
    actions: Mapping[str, str] | None = None,
    fallback_action: str = FALLBACK_ACTION,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Score an uploaded CSV and write the results to a new CSV directory. Invalid rows are labelled ``Error``.

    ``actions`` maps a risk level, such as ``High Risk``, to its ``recommended_action``.
    """
    model = Model.load(spark, CHURN, model_dir)
    requests = read_csv_text(spark, input_path, layout)
    probability = F.col("probability")
    output_cols = {
        "prediction": F.when(probability > 0.5, "Churn")
        .when(probability <= 0.5, "Retain")
        .otherwise("Error"),
        "churn_pct": F.coalesce(F.round(100 * probability, 2), F.lit(0.0)),
        "retention_pct": F.coalesce(F.round(100 * (1 - probability), 2), F.lit(0.0)),
        "risk_level": F.coalesce(
            risk_tier(probability, "High Risk", "Medium Risk", "Low Risk"),
            F.lit("Error"),
        ),
    }
    numbered = requests.drop(*RESULT_COLUMNS).withColumn(
        "_upload_order", F.monotonically_increasing_id()
    )
    scored = (
        score_requests(numbered, model, reorder=True)
        .withColumns(output_cols)
        .drop("probability")
    )
    scored = materialize(
        scored.withColumn(
            "recommended_action", recode("risk_level", actions or {}, fallback_action)
        )
    )
    scored = scored.sortWithinPartitions("_upload_order").drop("_upload_order")
    write_csv(scored, output_path)
    return scored


@job
def churn_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export all subscriber rows as CSV requests and score them with the saved model.

    If ``model_dir`` is omitted, a model is trained on first use.
    """
    root = resolve_output_dir(spark, "churn_batch_scoring", output_dir)
    model_dir = model_dir or ensure_trained(CHURN, spark, data_dir, f"{root}/model")
    with VersionedDirectory(spark, f"{root}/batches").publish() as version_dir:
        requests = read_table(spark, data_dir, "subscribers").select(
            "customer_id", *REQUEST_COLUMNS
        )
        write_csv(requests, f"{version_dir}/requests")
        scored = score_upload(
            spark, model_dir, f"{version_dir}/requests", f"{version_dir}/scored"
        )
    return scored.select("customer_id", "is_valid", *RESULT_COLUMNS)
