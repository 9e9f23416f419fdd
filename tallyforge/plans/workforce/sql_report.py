"""User-defined SQL reports on the staff tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyforge.catalog import job
from tallyforge.operators.select_text import run_select
from tallyforge.plans.workforce.history import staff_history
from tallyforge.plans.workforce.staff import employees

REVIEW_AFTER_DAYS = 30

# Spark broadcasts an uncorrelated NOT IN subquery regardless of size. Correlating it provides a join key to shuffle on.
NON_MANAGERS_SQL = r"""
WITH salaries AS (
    SELECT emp_no, salary, from_date FROM staff_history WHERE kind = 'salary' AND salary IS NOT NULL
), pay AS (
    SELECT emp_no, min(from_date) AS first_paid, max(salary) AS highest FROM salaries GROUP BY emp_no
), managers AS (
    SELECT DISTINCT emp_no FROM staff_history WHERE kind = 'manager'
), superiors AS (
    SELECT DISTINCT reports_to FROM employees
)
SELECT
    e.emp_no,
    DECODE(e.gender, 'M', 'Male', 'F', 'Female', 'Unknown') AS gender_label,
    NVL(e.job_title, 'Unknown') AS job_title,
    NVL(REGEXP_LIKE(e.last_name, r'\A[A-Za-z]+\z'), false) AS plain_name,
    e.hire_date + :review_days AS review_date,
    NVL(pay.first_paid <= e.hire_date + :review_days, false) AS paid_by_review,
    NVL(pay.highest > (SELECT avg(salary) FROM salaries), false) AS above_average,
    NOT EXISTS (SELECT 1 FROM superiors WHERE superiors.reports_to = e.emp_no) AS no_reports
FROM employees e LEFT JOIN pay ON pay.emp_no = e.emp_no
WHERE e.emp_no NOT IN (SELECT emp_no FROM managers WHERE managers.emp_no = e.emp_no)
"""


def query_staff(
    staff: DataFrame,
    history: DataFrame,
    text: str = NON_MANAGERS_SQL,
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SELECT query against ``employees`` and the deduplicated ``staff_history``."""
    tables = {"employees": staff, "staff_history": history.distinct()}
    return run_select(
        text, tables, {"review_days": REVIEW_AFTER_DAYS, **(arguments or {})}
    )


@job
def staff_sql_report(
    spark: SparkSession, data_dir: str, text: str = NON_MANAGERS_SQL
) -> DataFrame:
    """Run a user-defined SELECT query against the staff tables.

    The default query reports review dates and salary checks for employees who have never been managers.
    """
    return query_staff(employees(spark, data_dir), staff_history(spark, data_dir), text)
