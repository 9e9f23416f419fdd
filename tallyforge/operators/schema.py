"""Schema validation and type coercion for input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tallyforge.functions.numeric import parse_number
from tallyforge.functions.text import strip
from tallyforge.sources.tables import to_struct_type


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Sequence[str], present: Sequence[str]):
        super().__init__(
            f"Missing columns: {', '.join(missing)}. The input has: {', '.join(present)}"
        )
        self.missing = list(missing)


def build_ddl(**columns_by_type: Iterable[str]) -> str:
    """Build a DDL schema string from names grouped by type, e.g. ``build_ddl(double=["age"], string=["city"])``."""
    return ", ".join(
        f"{name} {data_type}"
        for data_type, names in columns_by_type.items()
        for name in names
    )


def tidy_name(name: str) -> str:
    """Normalize a header to a column name: trim it, replace spaces with underscores and remove question marks."""
    return name.strip().replace(" ", "_").replace("?", "")


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing. Matching is case-insensitive."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(missing, df.columns)


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns of a given type, such as ``NumericType`` or ``StringType``."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in excluded
    ]


def find_text_column(df: DataFrame, preferred: Sequence[str]) -> str:
    """Return the first preferred string column present (case-insensitive), falling back to the first string column."""
    string_cols = columns_of_type(df, StringType)
    by_name = {name.lower(): name for name in string_cols}
    candidates = [
        by_name[name.lower()] for name in preferred if name.lower() in by_name
    ] + string_cols
    if not candidates:
        raise MissingColumnsError(preferred, df.columns)
    return candidates[0]


def conform_to_schema(
    df: DataFrame, schema: StructType | str, optional: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast columns to match the schema's casing and types. Values that cannot be cast become null.

    Missing ``optional`` columns are added as nulls. Columns outside the schema are left unchanged.
    """
    target_schema = to_struct_type(schema)
    require_columns(df, (name for name in target_schema.names if name not in optional))
    canonical_names = {name.lower(): name for name in target_schema.names}
    df = df.toDF(*(canonical_names.get(name.lower(), name) for name in df.columns))
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _cast_column(
            field.name, source_types.get(field.name), field.dataType
        )
        for field in target_schema
        if source_types.get(field.name) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    if not isinstance(source_type, StringType):
        return F.col(name).try_cast(target_type)
    if isinstance(target_type, IntegralType):
        number = parse_number(name)
        return F.coalesce(
            strip(name).try_cast(target_type),
            F.when(number % 1 == 0, number.try_cast(target_type)),
        )
    if isinstance(target_type, NumericType):
        return parse_number(name).try_cast(target_type)
    return strip(name).try_cast(target_type)
