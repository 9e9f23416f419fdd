"""Employee reports: directory, current positions, careers, departments and the reporting hierarchy."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.columns import holds
from tallyforge.functions.dates import whole_years
from tallyforge.operators.hierarchy import walk_hierarchy
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import number_rows
from tallyforge.plans.workforce.history import (
    current_facts,
    current_manager,
    is_kind,
    is_open,
    mean_salary,
    postings,
    salary_totals,
    staff_history,
)
from tallyforge.sources.store import publish_tables
from tallyforge.sources.tables import read_table
from tallyforge.workspace import resolve_output_dir

# Export date of the employees table.
EXPORT_DATE = datetime.date(2025, 1, 1)
LONGEST_SERVING = 10
LARGE_TEAM_THRESHOLD = 5


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employees table, which has one row per employee."""
    return read_table(spark, data_dir, "employees")


@job
def employee_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = EXPORT_DATE,
) -> DataFrame:
    """Return formatted names, hire date parts, age, tenure and seniority, and publish the longest-serving employees."""
    staff = employees(spark, data_dir).select(
        "emp_no", "first_name", "last_name", "birth_date", "hire_date"
    )
    by_seniority = [F.asc_nulls_last("hire_date"), "emp_no"]
    longest_serving = (
        staff.orderBy(*by_seniority)
        .limit(LONGEST_SERVING)
        .withColumn("tenure", whole_years("hire_date", as_of))
    )
    publish_tables(
        spark,
        resolve_output_dir(spark, "employee_directory", output_dir),
        {"longest_serving": longest_serving},
    )
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    return number_rows(staff, by_seniority, name="seniority").select(
        "emp_no",
        full_name.alias("full_name"),
        F.upper(full_name).alias("upper_name"),
        F.length("first_name").alias("first_name_length"),
        F.translate("last_name", "a", "A").alias("marked_last_name"),
        F.year("hire_date").alias("hire_year"),
        F.date_format("hire_date", "MMMM").alias("hire_month"),
        whole_years("birth_date", as_of).alias("age"),
        whole_years("hire_date", as_of).alias("tenure"),
        "seniority",
    )


@job
def current_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current department, title, salary and manager of every employee who has a current department."""
    history = staff_history(spark, data_dir)
    positions = (
        current_facts(history, "dept", "title", "salary")
        .filter(F.col("dept").isNotNull())
        .selectExpr(
            "emp_no",
            "dept.dept_no",
            "title.title",
            "salary.salary",
            "salary.from_date AS salary_since",
        )
    )
    staff = (
        employees(spark, data_dir)
        .select("emp_no", "first_name", "last_name")
        .join(positions, "emp_no")
    )
    managers = (
        history.filter(is_kind("manager"))
        .groupBy("dept_no")
        .agg(current_manager().alias("manager_no"))
    )
    return lookup_join(staff, managers, ["dept_no"], spread_by=["emp_no"]).select(
        *staff.columns, "manager_no"
    )


@job
def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employee's department and title history, flagging those who never managed or have no salary."""
    title = F.when(is_kind("title"), F.col("title"))
    title_history = F.sort_array(
        F.collect_list(F.when(title.isNotNull(), F.struct("from_date", "title")))
    )
    history = staff_history(spark, data_dir)
    titles = (
        history.filter(title.isNotNull())
        .distinct()
        .groupBy("emp_no")
        .agg(title_history["title"].alias("path"))
    )
    career_stats = (
        history.filter(~is_kind("title"))
        .select(
            "emp_no", "kind", F.when(is_kind("dept"), F.col("dept_no")).alias("dept_no")
        )
        .distinct()
        .groupBy("emp_no")
        .agg(
            F.count("dept_no").alias("departments"),
            F.bool_or(is_kind("manager")).alias("managed"),
            F.bool_or(is_kind("salary")).alias("paid"),
        )
    )
    dept_count = F.coalesce("departments", F.lit(0))
    title_count = F.coalesce(F.array_size(F.array_distinct("path")), F.lit(0)).cast(
        "long"
    )
    careers = (
        employees(spark, data_dir)
        .select("emp_no")
        .join(career_stats, "emp_no", "left")
        .join(titles, "emp_no", "left")
    )
    return careers.select(
        "emp_no",
        dept_count.alias("departments"),
        (dept_count > 1).alias("moved"),
        title_count.alias("titles"),
        (title_count == 1).alias("title_unchanged"),
        F.array_join("path", " > ").alias("title_path"),
        (~holds(F.col("managed"))).alias("never_manager"),
        (~holds(F.col("paid"))).alias("no_salary"),
    )


@job
def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current headcount, managers and mean salary per department, including those with no staff.

    The mean covers the full salary history of the department's current employees.
    """
    history = staff_history(spark, data_dir)
    memberships = (
        history.filter(is_kind("dept", "manager") & F.col("dept_no").isNotNull())
        .groupBy("dept_no", "emp_no")
        .agg(
            F.bool_or(is_kind("dept")).alias("ever_staff"),
            F.bool_or(is_kind("dept") & is_open()).alias("is_staff"),
            F.bool_or(is_kind("manager")).alias("ever_manager"),
            F.max(F.when(is_kind("manager") & is_open(), F.col("from_date"))).alias(
                "manages_since"
            ),
        )
    )
    salary_stats = salary_totals(history).withColumnRenamed("emp_no", "paid_no")
    headcount = F.count_if("is_staff")
    manager_no = F.max(
        F.when(F.col("manages_since").isNotNull(), F.struct("manages_since", "emp_no"))
    )["emp_no"]
    return (
        memberships.join(
            salary_stats,
            (F.col("emp_no") == F.col("paid_no")) & F.col("is_staff"),
            "left",
        )
        .groupBy("dept_no")
        .agg(
            headcount.alias("staff"),
            (~F.bool_or("ever_staff")).alias("never_staffed"),
            F.count_if("ever_manager").alias("managers"),
            manager_no.alias("manager_no"),
            (manager_no.isNotNull() & (headcount > LARGE_TEAM_THRESHOLD)).alias(
                "large_team"
            ),
            mean_salary().alias("mean_salary"),
        )
    )


@job
def hired_before_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees hired before a manager of their department, across all past and current assignments."""
    history = staff_history(spark, data_dir)
    hire_dates = employees(spark, data_dir).select("emp_no", "hire_date").dropna()
    staff = postings(history, "dept").join(hire_dates, "emp_no")
    managers = postings(history, "manager").join(hire_dates, "emp_no")
    managers = managers.withColumnsRenamed(
        {"emp_no": "manager_no", "hire_date": "manager_hire_date"}
    )
    return (
        lookup_join(staff, managers, ["dept_no"], spread_by=["emp_no"], how="inner")
        .filter(F.col("hire_date") < F.col("manager_hire_date"))
        .select("emp_no", "manager_no", "dept_no", "hire_date", "manager_hire_date")
    )


@job
def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's hierarchy root, depth and subordinate count, unless their reporting chain has a cycle."""
    hierarchy = walk_hierarchy(employees(spark, data_dir), "emp_no", "reports_to")
    return hierarchy.withColumnsRenamed(
        {"root": "root_no", "descendants": "subordinates"}
    )
