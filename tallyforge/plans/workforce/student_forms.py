"""Predict final exam scores from student forms using the saved score model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.text import fold
from tallyforge.learning.forms import load_and_report_model, score_forms
from tallyforge.learning.levels import CategoryLevels
from tallyforge.learning.recipe import Model
from tallyforge.plans.workforce.people_models import (
    NOT_GIVEN,
    STUDENT_SCORE,
    STUDY_CATEGORIES,
    graded,
)
from tallyforge.sources.tables import read_deduplicated
from tallyforge.workspace import resolve_output_dir

# Validation rules: inclusive ranges for numeric fields and minimum lengths for text fields.
VALID_RANGES = {
    "student_age": (14, 30),
    "study_hours": (0, 60),
    "sleep_hours": (0, 16),
    "attendance_percentage": (0, 100),
    "previous_exam_scores": (0, 100),
    "assignment_completion_rate": (0, 100),
}
MIN_LENGTHS = {"gender": 1, "participation_level": 2, "subject": 2}
INACTIVE_PARTICIPATION_LEVELS = ("low", "inactive", "no")


def to_exam_records(forms: DataFrame) -> DataFrame:
    """Add the exam record columns. The past score is a weighted average of the last exam and assignment completion."""
    participates = F.when(
        fold("participation_level").isin(*INACTIVE_PARTICIPATION_LEVELS), "No"
    ).otherwise("Yes")
    return forms.withColumns(
        {
            "study_hours_per_week": F.col("study_hours"),
            "attendance_rate": F.col("attendance_percentage"),
            "past_exam_scores": 0.7 * F.col("previous_exam_scores")
            + 0.3 * F.col("assignment_completion_rate"),
            "parental_education_level": F.col("subject"),
            "internet_access_at_home": F.lit("Yes"),
            "extracurricular": participates,
            "extracurricular_activities": participates,
        }
    )


def _map_to_model_categories(model: Model, forms: DataFrame) -> DataFrame:
    records_df = to_exam_records(forms)
    levels = CategoryLevels.of(model.preparation.states[-1])
    for name in STUDY_CATEGORIES:
        records_df = levels.respell(records_df, name, ignored=NOT_GIVEN)
    return records_df


def score_student_forms(forms: DataFrame, model: Model) -> DataFrame:
    """Return the past score, predicted score, prediction range and grade for each form with a ``form_id``.

    Category matching ignores case and surrounding whitespace. Unseen values are scored as the first known category.
    """
    rules = {
        name: F.col(name).between(*bounds) for name, bounds in VALID_RANGES.items()
    }
    rules |= {
        name: F.length(name) >= min_length for name, min_length in MIN_LENGTHS.items()
    }
    predicted = F.round("predicted", 2)
    grade_columns = graded(model, predicted)
    output_columns = {
        "past_score": F.col("past_exam_scores"),
        "extracurricular": F.col("extracurricular"),
        "predicted": predicted,
        **{name: F.round(grade_columns[name], 2) for name in ("low", "high")},
        "grade": grade_columns["grade"],
    }
    return score_forms(
        forms,
        "form_id",
        rules,
        partial(_map_to_model_categories, model),
        model,
        output_columns,
    )


@job
def student_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate and score student forms with the exam model in ``model_dir``, training one if none is given."""
    root = resolve_output_dir(spark, "student_form_scoring", output_dir)
    forms = read_deduplicated(
        spark, data_dir, "student_forms", *VALID_RANGES, *MIN_LENGTHS
    )
    return score_student_forms(
        forms, load_and_report_model(STUDENT_SCORE, spark, data_dir, root, model_dir)
    ).drop("errors")
