"""Score incomplete resume forms with the saved screening model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.learning.forms import load_and_report_model, score_forms
from tallyforge.learning.recipe import Model
from tallyforge.operators.cleaning import null_non_finite
from tallyforge.plans.workforce.people_models import RESUME_INPUTS, RESUME_SCREENING
from tallyforge.plans.workforce.staff import employees
from tallyforge.workspace import resolve_output_dir

# Valid ranges (inclusive) for the required and optional numeric fields.
REQUIRED_RANGES = {"years_experience": (0, 40), "certifications": (0, 30)}
OPTIONAL_RANGES = {
    "skills_match_score": (0, 100),
    "project_count": (0, 100),
    "resume_length": (50, 5_000),
    "code_activity": (0, 5_000),
}
DEFAULT_MATCH_SCORE = 70.0
DEFAULT_EDUCATION = "Bachelors"
MIN_ESTIMATED_LENGTH = 120


def with_estimated_resume_figures(forms: DataFrame) -> DataFrame:
    """Impute missing fields using defaults, ``certifications``, ``skills_count`` and the optional ``resume_text``."""
    text_length = (
        F.length("resume_text") if "resume_text" in forms.columns else F.lit(0)
    )
    estimates = {
        "skills_match_score": F.lit(DEFAULT_MATCH_SCORE),
        "project_count": F.try_add("certifications", F.lit(2)),
        "resume_length": F.greatest(F.lit(MIN_ESTIMATED_LENGTH), text_length),
        "code_activity": F.greatest(F.lit(10), 25 * F.col("skills_count").cast("long")),
        "education_level": F.lit(DEFAULT_EDUCATION),
    }
    cleaned = forms.withColumn(
        "education_level", F.nullif("education_level", F.lit(""))
    )
    return cleaned.withColumns(
        {name: F.coalesce(name, estimate) for name, estimate in estimates.items()}
    )


def score_resume_forms(forms: DataFrame, model: Model) -> DataFrame:
    """Score each form with an ``emp_no``, returning its imputed fields, recommendation and suitability percentage."""
    rules = {
        name: F.col(name).between(*bounds) for name, bounds in REQUIRED_RANGES.items()
    }
    rules |= {
        name: F.col(name).isNull() | F.col(name).between(*bounds)
        for name, bounds in OPTIONAL_RANGES.items()
    }
    output_cols = {
        **{name: F.col(name) for name in RESUME_INPUTS if name not in REQUIRED_RANGES},
        "result": F.when(F.col("predicted") == 1, "Shortlist Recommended").otherwise(
            "Needs Manual Review"
        ),
        "suitability": F.round("suitability", 2),
    }
    forms = null_non_finite(forms).fillna(0, ["certifications", "skills_count"])
    return score_forms(
        forms, "emp_no", rules, with_estimated_resume_figures, model, output_cols
    )


@job
def resume_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Impute and score each resume using the screening model in ``model_dir``, training one if none is given."""
    root = resolve_output_dir(spark, "resume_form_scoring", output_dir)
    screened = employees(spark, data_dir).filter(F.col("screening").isNotNull())
    forms = screened.select(
        "emp_no",
        "screening.*",
        "job_profile.certifications",
        "job_profile.skills_count",
    )
    return score_resume_forms(
        forms, load_and_report_model(RESUME_SCREENING, spark, data_dir, root, model_dir)
    ).drop("errors")
