"""Read and write standard CSV: comma-delimited and double-quoted, with embedded quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyforge.functions.columns import ColumnLike, as_column
from tallyforge.functions.text import is_full_match
from tallyforge.operators.schema import conform_to_schema, tidy_name
from tallyforge.sources.tables import to_struct_type

LATIN_1 = "ISO-8859-1"

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Cap the file size: exports may contain multiline fields, in which case each file is read by a single task.
ROWS_PER_FILE = 500_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Spark reads a quoted empty field as null unless given a sentinel. U+FFFF is a noncharacter, so text never contains it.
EMPTY_STRING_SENTINEL = "\uffff"

QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
PLAIN_FIELD = r'(?!")[^,]*+'


@dataclass(frozen=True)
class CsvLayout:
    """Read options for a CSV source. The default is UTF-8 with a header containing the expected column names.

    ``names`` lists the columns of a headerless file. ``renames`` maps header names to expected names,
    and ``unnamed_first`` names a first column whose header is blank. Files with multiline fields are not
    splittable in Spark. If ``multi_line`` is unset, such fields are detected with a parallel scan of the lines.
    """

    encoding: str = "UTF-8"
    names: Sequence[str] | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    unnamed_first: str | None = None
    multi_line: bool | None = None


def read_csv_text(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read a CSV file or directory as string columns with normalized names."""
    multi_line = (
        _may_be_multiline(spark, path, layout.encoding)
        if layout.multi_line is None
        else layout.multi_line
    )
    reader = spark.read.options(
        **DIALECT, encoding=layout.encoding, multiLine=multi_line
    )
    if layout.names:
        return reader.schema(
            ", ".join(f"`{name}` string" for name in layout.names)
        ).csv(path)
    df = reader.csv(path, header=True)
    renames = {tidy_name(old).lower(): new for old, new in layout.renames.items()}
    if layout.unnamed_first:
        renames["_c0"] = layout.unnamed_first
    normalized_names = map(tidy_name, df.columns)
    return df.toDF(*(renames.get(name.lower(), name) for name in normalized_names))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    layout: CsvLayout = CsvLayout(),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read CSV and cast it to ``schema``, matching columns by name regardless of order or case.

    A missing column raises unless it is ``optional``. Unparseable values become null; extra columns remain strings.
    """
    return conform_to_schema(read_csv_text(spark, path, layout), schema, optional)


def write_csv(
    df: DataFrame, path: str, header: bool = True, encoding: str = "UTF-8"
) -> None:
    """Write CSV to a new directory. For Latin-1, each unencodable character is replaced with a single ``?``."""
    if encoding == LATIN_1:
        df = df.withColumns(
            {
                name: F.regexp_replace(name, r"[^\x00-\xFF]", "?")
                for name in _get_string_columns(df)
            }
        )
    options = {
        **DIALECT,
        "header": header,
        "encoding": encoding,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
    }
    df.write.options(**options, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read headerless ``write_csv`` output losslessly, distinguishing empty strings from nulls."""
    options = {
        **DIALECT,
        "encoding": encoding,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "mode": "FAILFAST",
    }
    reader = spark.read.schema(to_struct_type(schema)).options(
        **options, lineSep="\n", multiLine=True
    )
    df = reader.csv(path, emptyValue=EMPTY_STRING_SENTINEL)
    return df.withColumns(
        {
            name: F.when(F.col(name) == EMPTY_STRING_SENTINEL, "").otherwise(
                F.col(name)
            )
            for name in _get_string_columns(df)
        }
    )


def csv_fields(line: ColumnLike) -> Column:
    """Parse a CSV line into an array of fields, or null if its quoting is malformed."""
    field_pattern = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
    terminated_line = F.concat(as_column(line), F.lit(","))

    def unquote(raw: Column) -> Column:
        inner = F.substring(raw, 2, F.length(raw) - 2)
        return F.when(
            raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(raw)

    raw_fields = F.regexp_extract_all(terminated_line, F.lit(f"({field_pattern}),"), 1)
    return F.when(
        is_full_match(terminated_line, f"(?:{field_pattern},)++"),
        F.transform(raw_fields, unquote),
    )


def _may_be_multiline(spark: SparkSession, path: str, encoding: str) -> bool:
    """Return whether any line may be an incomplete record. Only ASCII-compatible encodings can be checked."""
    if encoding.upper() not in ("UTF-8", "US-ASCII", LATIN_1):
        return True
    quoted_lines_df = spark.read.text(path).filter(F.col("value").contains('"'))
    is_complete_record = is_full_match(
        F.concat("value", F.lit(",")), f"(?:(?:{QUOTED_FIELD}|{PLAIN_FIELD}),)++"
    )
    return not quoted_lines_df.filter(~is_complete_record).isEmpty()


def _get_string_columns(df: DataFrame) -> list[str]:
    return [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
