"""Target-encode high-cardinality payment columns as fraud rates, and score payments with an external model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.operators.external_model import ExternalModel, save_model
from tallyforge.operators.target_encoding import FOLDS, SMOOTHING, TargetStatistics
from tallyforge.plans.payments.fraud import SIGNALS, is_reviewed
from tallyforge.sources.store import VersionedDirectory, publish_tables, read_published
from tallyforge.sources.tables import read_deduplicated, read_table
from tallyforge.workspace import materialize, resolve_output_dir

RATE_COLUMNS = {
    "customer_id": "customer_rate",
    "category": "category_rate",
    "flight_code": "flight_rate",
}

# Log-odds coefficients of the starter scorecard: the intercept, then weights for log(amount) and the six signals.
SCORECARD_INTERCEPT = -9.0
SCORECARD_WEIGHTS = (0.5, 1.9, -1.5, 1.1, -0.7, 0.3, 0.1)


@job
def fraud_target_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Compute smoothed out-of-fold fraud rates for each payment's customer, category and flight.

    Unreviewed payments have no fold and are encoded using all reviewed payments. The statistics are saved for
    encoding new payments.
    """
    root = resolve_output_dir(spark, "fraud_target_encoding", output_dir)
    payments = read_deduplicated(
        spark,
        data_dir,
        "card_payments",
        "customer_id",
        "category",
        "flight.flight_code",
        "is_fraud",
    )
    payments = materialize(
        payments.withColumn(
            "fold", F.when(is_reviewed(), F.pmod("payment_id", FOLDS).cast("int"))
        )
    )
    statistics = TargetStatistics.fit(payments, list(RATE_COLUMNS), "is_fraud", "fold")
    statistics.save(root)
    return statistics.encode(payments, RATE_COLUMNS, "fold", smoothing).select(
        "payment_id", "fold", *RATE_COLUMNS.values()
    )


def add_target_encodings(
    payments: DataFrame, output_dir: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add fraud rate columns using the statistics saved by ``fraud_target_encoding``. Labels are not required."""
    statistics = TargetStatistics.load(payments.sparkSession, output_dir)
    flattened = payments.withColumn("flight_code", F.col("flight.flight_code"))
    return statistics.encode(flattened, RATE_COLUMNS, smoothing=smoothing).drop(
        "flight_code"
    )


def starter_scorecard(payments: np.ndarray) -> np.ndarray:
    """Return fraud probabilities for rows of an amount and six signals. Refunds and zero amounts raise ValueError."""
    amounts, *signals = payments.T
    if (amounts <= 0).any():
        raise ValueError("The amount must be positive")
    log_odds = sum(
        map(np.multiply, SCORECARD_WEIGHTS, [np.log(amounts), *signals]),
        SCORECARD_INTERCEPT,
    )
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


@job
def external_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Score every payment with the model in ``model_file`` or the starter scorecard, flagging unscorable rows.

    All payments and their results are published as the ``scored`` table.
    """
    root = resolve_output_dir(spark, "external_model_scoring", output_dir)
    if model_file is None:
        with VersionedDirectory(spark, f"{root}/scorecard").publish() as version_dir:
            model_file = f"{version_dir}/model.pickle"
            save_model(spark, model_file, starter_scorecard, ["amount", *SIGNALS])
    scored = ExternalModel.load(spark, model_file).score(
        read_table(spark, data_dir, "card_payments").distinct()
    )
    publish_tables(spark, root, {"scored": scored})
    return read_published(spark, root, "scored").select(
        "payment_id", "status", "probability", "predicted"
    )
