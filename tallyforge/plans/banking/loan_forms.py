"""Score short loan application forms with the saved loan default model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.bands import assign_tier
from tallyforge.functions.columns import recode
from tallyforge.functions.numeric import clip, finite
from tallyforge.functions.text import fold
from tallyforge.learning.forms import load_and_report_model, score_forms
from tallyforge.learning.recipe import Model
from tallyforge.plans.banking.lending import LOAN_DEFAULT
from tallyforge.sources.tables import read_deduplicated
from tallyforge.workspace import resolve_output_dir

# Inclusive (min, max) bounds for each numeric form field.
VALID_RANGES = {
    "age": (18, 85),
    "annual_income": (50_000, math.inf),
    "amount_asked": (1_000, math.inf),
    "credit_score": (300, 900),
    "loan_term": (1, 40),
    "interest_rate": (1, 40),
    "debt": (0, math.inf),
    "no_of_children": (0, 10),
}
HISTORY_FACTORS = {"poor": 1.2, "average": 1.0}
GOOD_HISTORY_FACTOR = 0.8
HISTORY_FROM_MISSED_PAYMENTS = {"poor": 3, "average": 1}
RISK_FROM_PERCENT = {"High": 70, "Medium": 40}


def with_estimated_balance(loans: DataFrame) -> DataFrame:
    """Estimate ``account_balance`` from the debt burden so that loans without an account can be scored.

    Requires the columns ``debt``, ``interest_rate`` (in percent), ``loan_term`` and ``credit_history``.
    """
    burden_factor = clip(
        F.col("interest_rate") / 10 + F.col("loan_term") / 24, 0.6, 1.6
    )
    history_factor = recode(
        fold("credit_history"), HISTORY_FACTORS, GOOD_HISTORY_FACTOR
    )
    return loans.withColumn(
        "account_balance", F.col("debt") * history_factor * burden_factor
    )


def score_loan_forms(forms: DataFrame, model: Model) -> DataFrame:
    """Score default risk for forms with a ``customer_id``, ``employed``, ``credit_history`` and valid numeric fields."""

    def prepare_features(validated_df: DataFrame) -> DataFrame:
        return with_estimated_balance(validated_df).withColumn(
            "employed", (F.col("employed") != 0).cast("int")
        )

    rules = {
        name: finite(name).between(*bounds) for name, bounds in VALID_RANGES.items()
    }
    rules |= {name: F.col(name).isNotNull() for name in ("employed", "credit_history")}
    default_pct = F.round(100 * F.col("probability"), 2)
    output_columns = {
        "adjusted_balance": F.col("account_balance"),
        "default_pct": default_pct,
        "prediction": F.when(F.col("predicted") == 1, "Default").otherwise(
            "No Default"
        ),
        "risk": assign_tier(default_pct, RISK_FROM_PERCENT, "Low"),
    }
    return score_forms(
        forms, "customer_id", rules, prepare_features, model, output_columns
    )


def application_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each applicant's form, using current loan, debt ratio and missed payments as proxies for uncollected fields."""
    customers = read_deduplicated(
        spark,
        data_dir,
        "bank_customers",
        *("employed", "age", "annual_income", "credit_score", "no_of_children"),
        *("application.amount_asked", "application.loan_term"),
        F.col("loan_amount").alias("debt"),
        F.col("credit.debtinc").alias("interest_rate"),
        assign_tier("missed_payments", HISTORY_FROM_MISSED_PAYMENTS, "good").alias(
            "credit_history"
        ),
        F.col("application").isNotNull().alias("has_applied"),
    )
    return customers.filter("has_applied").drop("has_applied")


@job
def loan_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate and score each application with the loan default model in ``model_dir``, or a newly trained one."""
    root = resolve_output_dir(spark, "loan_form_scoring", output_dir)
    model = load_and_report_model(LOAN_DEFAULT, spark, data_dir, root, model_dir)
    return score_loan_forms(application_forms(spark, data_dir), model).drop("errors")
