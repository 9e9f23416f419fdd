"""Salary history, rankings and comparisons."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.operators.changes import is_close, presence
from tallyforge.operators.joins import lookup_join, salted_join
from tallyforge.operators.ordering import number_rows, top_rows
from tallyforge.operators.series import with_bounded_window_columns
from tallyforge.plans.workforce.history import (
    OPEN_END,
    current_facts,
    is_kind,
    is_valid_on,
    mean_salary,
    postings,
    salary_totals,
    staff_history,
)
from tallyforge.plans.workforce.staff import employees
from tallyforge.workspace import materialize

TOP_EARNERS = 5
SALARY_TOLERANCE = {"absolute": 2.0, "relative": 1e-5}


@job
def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each employee's salary periods by date, adding previous, next, first and last salaries and the change."""
    periods = staff_history(spark, data_dir).filter(is_kind("salary")).distinct()
    periods = periods.select(
        "emp_no",
        "from_date",
        F.coalesce("to_date", F.lit(OPEN_END)).alias("to_date"),
        "salary",
    )
    numbered = materialize(
        number_rows(
            periods, ["from_date", "to_date", "salary"], ["emp_no"], "period_no"
        )
    )

    def build_lag_lead(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_salary": F.lag("salary").over(window),
            "next_salary": F.lead("salary").over(window),
        }

    first_last_salaries = numbered.groupBy("emp_no").agg(
        F.min_by("salary", "period_no").alias("first_salary"),
        F.max_by("salary", "period_no").alias("last_salary"),
    )
    joined = salted_join(
        numbered, first_last_salaries, ["emp_no"], spread_by=["period_no"], how="inner"
    )
    salary = F.col("salary").cast("long")
    return with_bounded_window_columns(
        joined, ["emp_no"], "period_no", build_lag_lead, before=1, after=1
    ).select(
        "emp_no",
        F.col("period_no").cast("int"),
        "from_date",
        "to_date",
        F.nullif("from_date", "to_date").alias("effective_from"),
        "salary",
        F.round(salary, -3).alias("salary_rounded"),
        "previous_salary",
        "next_salary",
        "first_salary",
        "last_salary",
        (salary - F.col("previous_salary")).alias("salary_change"),
    )


@job
def salaries_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose highest salary exceeds the mean of a current or former department.

    Each row also flags whether that salary exceeds the company mean and whether it is the company maximum.
    """
    history = staff_history(spark, data_dir)
    salary_stats = materialize(salary_totals(history))
    company_mean, company_max = salary_stats.agg(
        mean_salary(), F.max("top_salary")
    ).first()
    dept_salaries = materialize(postings(history, "dept").join(salary_stats, "emp_no"))
    dept_means = dept_salaries.groupBy("dept_no").agg(mean_salary().alias("dept_mean"))
    top_salary = F.col("top_salary")
    return (
        lookup_join(
            dept_salaries, dept_means, ["dept_no"], spread_by=["emp_no"], how="inner"
        )
        .filter(top_salary > F.col("dept_mean"))
        .join(employees(spark, data_dir), "emp_no", "left_semi")
        .select(
            "emp_no",
            "dept_no",
            top_salary,
            "dept_mean",
            (top_salary > F.lit(company_mean)).alias("above_company"),
            (top_salary == F.lit(company_max)).alias("is_maximum"),
        )
    )


@job
def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-paid current employees company-wide and per department, with rank and dense rank."""
    facts = current_facts(staff_history(spark, data_dir), "dept", "salary")
    scopes = F.array_distinct(
        F.array_compact(F.array(F.lit("company"), "dept.dept_no"))
    )
    salaries = facts.select(
        F.explode(scopes).alias("scope"), "emp_no", "salary.salary"
    ).dropna()
    top_salaries = top_rows(
        salaries, ["scope"], [F.desc("salary"), "emp_no"], TOP_EARNERS, "position"
    )
    # Ranking only the top N gives the same ranks as ranking all rows, because no excluded row has a higher salary.
    salary_window = Window.partitionBy("scope").orderBy(F.desc("salary"))
    return top_salaries.select(
        "scope",
        "position",
        "emp_no",
        "salary",
        F.rank().over(salary_window).alias("salary_rank"),
        F.dense_rank().over(salary_window).alias("dense_salary_rank"),
    )


@job
def staff_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    before: datetime.date = datetime.date(2020, 1, 1),
    after: datetime.date = datetime.date(2024, 12, 31),
) -> DataFrame:
    """Compare department memberships and salaries between two snapshot dates."""
    history = staff_history(spark, data_dir)
    memberships = presence(
        *(
            postings(history.filter(is_valid_on(as_of)), "dept")
            for as_of in (before, after)
        )
    )
    salaries = (
        history.filter(is_kind("salary") & (is_valid_on(before) | is_valid_on(after)))
        .groupBy("emp_no")
        .agg(
            F.max(F.when(is_valid_on(before), F.col("salary"))).alias("salary_before"),
            F.max(F.when(is_valid_on(after), F.col("salary"))).alias("salary_after"),
        )
    )
    return memberships.join(salaries, "emp_no", "left").withColumns(
        {
            "same_salary": F.col("salary_before").eqNullSafe(F.col("salary_after")),
            "close_salary": is_close(
                "salary_before", "salary_after", **SALARY_TOLERANCE
            ),
        }
    )
