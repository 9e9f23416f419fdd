"""Strict parsing of JSON objects from text that is often not valid JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column, evaluate_once
from tallyforge.functions.text import strip

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def json_object(text: ColumnLike, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings, or return null unless the entire text is a single JSON object.

    Non-string values are returned as compact JSON. ``from_json`` ignores trailing content after the
    first value, so the text is wrapped in an array with a sentinel that must parse as the second
    element. The sentinel is the text's own digest, which the text cannot contain.
    """
    text = as_column(text)
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_digest":"'), digest, F.lit('"}]}')
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in (*fields, "_digest"))
    parsed = F.from_json(
        wrapped, f"items array<struct<{fields_ddl}>>, corrupt string", STRICT_JSON
    )

    def extract_object(document: Column) -> Column:
        items = document["items"]
        is_valid = (
            document["corrupt"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)["_digest"] == digest)
        )
        return F.when(is_valid, F.get(items, 0).dropFields("_digest"))

    return evaluate_once(parsed, extract_object)


def without_code_fence(text: ColumnLike) -> Column:
    """Trim the text and remove the Markdown code fence that LLMs often wrap around JSON."""
    return F.regexp_replace(strip(text), r"\A```(?:json)?|```\z", "")
