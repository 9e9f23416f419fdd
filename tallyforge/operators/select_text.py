"""Run a user-supplied SELECT query against named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame


def run_select(
    sql: str, tables: Mapping[str, DataFrame], params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query that references tables by name and parameters as ``:name``.

    The SQL is wrapped in a subquery, so Spark's parser rejects statements that would modify anything. Table names
    are scoped to this query. This is not a sandbox: a query can read anything the session can.
    """
    spark = next(iter(tables.values())).sparkSession
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{query}\n)", dict(params or {}), **tables
    )
