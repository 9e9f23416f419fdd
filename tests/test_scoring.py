"""Tests for jobs that score uploads, streams and users with saved models. The uploads are synthetic."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyforge.learning.layout import sort_in_runs
from tallyforge.operators.schema import build_ddl
from tallyforge.plans.banking import loan_forms
from tallyforge.plans.buildings import weather
from tallyforge.plans.workforce import resume_forms, student_forms
from tallyforge.sources.store import read_published
from tallyforge.sources.tables import read_table
from tallyforge.streaming.churn import churn_stream_scoring
from tests.small_models import small, with_few_trees
from tests.support import assert_same_rows, auc, get_data_dir

VALID_LOAN_FORMS_SQL = """
    SELECT DISTINCT customer_id,
        coalesce(
            employed IS NOT NULL AND missed_payments IS NOT NULL AND age BETWEEN 18 AND 85
            AND annual_income >= 50000 AND isfinite(annual_income) AND application.amount_asked >= 1000
            AND credit_score BETWEEN 300 AND 900 AND application.loan_term BETWEEN 1 AND 40
            AND credit.debtinc BETWEEN 1 AND 40 AND loan_amount >= 0 AND isfinite(loan_amount)
            AND no_of_children BETWEEN 0 AND 10, false
        ) AS is_valid,
        if(is_valid, loan_amount, NULL) * if(missed_payments >= 3, 1.2, if(missed_payments >= 1, 1, 0.8))
            * least(greatest(credit.debtinc / 10 + application.loan_term / 24, 0.6), 1.6) AS adjusted_balance
    FROM bank_customers WHERE application IS NOT NULL"""
VALID_STUDENT_FORMS_SQL = """
    SELECT DISTINCT form_id,
        coalesce(
            student_age BETWEEN 14 AND 30 AND study_hours BETWEEN 0 AND 60 AND sleep_hours BETWEEN 0 AND 16
            AND attendance_percentage BETWEEN 0 AND 100 AND previous_exam_scores BETWEEN 0 AND 100
            AND assignment_completion_rate BETWEEN 0 AND 100
            AND length(gender) >= 1 AND length(participation_level) >= 2 AND length(subject) >= 2, false
        ) AS is_valid,
        if(is_valid, 0.7 * previous_exam_scores + 0.3 * assignment_completion_rate, NULL) AS past_score,
        CASE WHEN NOT is_valid THEN NULL
            WHEN regexp_full_match(lower(participation_level), '[\\s\\pZ]*(low|inactive|no)[\\s\\pZ]*') THEN 'No'
            ELSE 'Yes' END AS extracurricular
    FROM student_forms"""
STUDENT_FORM_SCHEMA = build_ddl(
    long=["form_id"],
    double=student_forms.VALID_RANGES,
    string=student_forms.MIN_LENGTHS,
)


def read_written_csv(output_dir):
    return pd.concat(
        pd.read_csv(path, keep_default_na=False)
        for path in sorted(Path(output_dir).glob("*.csv"))
    )


def test_estimates_missing_features_from_partial_forms(table):
    loans = [
        (1000.0, 5.0, 12, " Poor"),
        (1000.0, 1.0, 1, None),
        (1000.0, 30.0, 60, "average"),
    ]
    schema = "debt double, interest_rate double, loan_term int, credit_history string"
    balances = (
        loan_forms.with_estimated_balance(table(schema, loans))
        .toPandas()
        .account_balance
    )
    assert balances.tolist() == pytest.approx([1200, 480, 1600])

    schema = "resume_length int, project_count int, code_activity int, skills_match_score int, education_level string"
    resume_rows = [
        (None, 9, None, None, "", text, 1, 4) for text in ("short", "long" * 50)
    ]
    resumes_df = table(
        f"{schema}, resume_text string, certifications int, skills_count int",
        resume_rows,
    )
    imputed_rows = [
        row[:5]
        for row in resume_forms.with_estimated_resume_figures(resumes_df).collect()
    ]
    assert imputed_rows == [
        (120, 9, 100, 70, "Bachelors"),
        (200, 9, 100, 70, "Bachelors"),
    ]

    student_df = table(
        STUDENT_FORM_SCHEMA, [(1, 20, 10.0, 8.0, 90.0, 80.0, 50.0, "F", "High", "PhD")]
    )
    assert student_forms.to_exam_records(
        student_df
    ).first().past_exam_scores == pytest.approx(71)


def test_weather_forests_train_and_reload(spark, folder):
    targets = [
        replace(target, forest=with_few_trees(target.forest))
        for target in weather.TARGETS
    ]
    scored_df = weather.train_weather(
        weather.weather_observations(spark, get_data_dir("sf0.01")), folder, targets
    )
    pdf = scored_df.where("is_test").toPandas()
    assert auc(pdf.actual_play, pdf.play_score) > 0.8
    assert (
        pdf.play_score.between(pdf.play_low, pdf.play_high).all()
        and (pdf.play_high > pdf.play_low).any()
    )
    errors_pdf = (
        read_published(spark, folder, "reports/errors").toPandas().set_index("target")
    )
    assert (
        errors_pdf.r2.predicted_temperature > 0.4
        and errors_pdf.r2.predicted_rainfall > 0.4
    )
    output_cols = ["reading_id", "play_score", "play_low", "predicted_rainfall"]
    rescored_df = weather.WeatherModel.load(spark, folder).score(scored_df)
    assert_same_rows(
        rescored_df.select(output_cols).collect(),
        scored_df.select(output_cols).collect(),
    )


def test_sorted_runs_are_bounded_and_preserve_all_rows(spark):
    df = spark.range(50_000, 0, -1, numPartitions=1)
    actual_ids = sort_in_runs(df, ["id"], run_bytes=100_000).toPandas().id.tolist()
    assert actual_ids == [
        *range(30_001, 50_001),
        *range(10_001, 30_001),
        *range(1, 10_001),
    ]
