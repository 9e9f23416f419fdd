"""Parse Atom feeds in the JVM.

``from_xml`` stops at the end of the root element and is not namespace-aware. Each feed is therefore wrapped in an
outer element that ends with a marker: if the marker is parsed, the whole file was read and is well-formed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import first_match, holds
from tallyforge.functions.text import or_empty
from tallyforge.operators.cleaning import with_column_computed_once

NAMESPACE = "http://www.w3.org/2005/Atom"
PREFIX_DECLARATION = rf"""xmlns:([\w.-]+)\s*=\s*["']{re.escape(NAMESPACE)}["']"""
# Whitespace, comments and processing instructions, which may surround the root element.
XML_MISC_PATTERN = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
XML_PROLOG_PATTERN = rf"(?s)\A﻿?(?:<\?xml\s.*?\?>)?{XML_MISC_PATTERN}(?:<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>{XML_MISC_PATTERN})?"
FEED_ROOT_PATTERN = (
    rf"(?s)\A(?:<feed[^<>]*/>|<feed[\s>].*</feed\s*>){XML_MISC_PATTERN}\z"
)

ENTRY_SCHEMA = (
    "struct<_xmlns: string, title: array<string>, summary: array<string>, "
    "link: array<struct<_href: string>>, author: array<struct<name: array<string>>>>"
)
FILE_SCHEMA = f"feed array<struct<_xmlns: string, entry: array<{ENTRY_SCHEMA}>>>, marker string, _corrupt_record string"


def read_feeds(files_df: DataFrame) -> DataFrame:
    """Parse each ``body`` and return its ``file_path`` with its ``entries``, or the ``reason`` the file was skipped.

    Entries are direct children of the root. Each has a ``title`` and ``summary`` (null if missing or empty, with
    nested markup preserved as text), the URL of its first ``link``, and its ``authors``. Entities declared in a
    DTD are never expanded, so a feed that uses them is treated as malformed.
    """
    prefix = F.nullif(F.regexp_extract("body", PREFIX_DECLARATION, 1), F.lit(""))
    root_xml = F.regexp_replace("body", XML_PROLOG_PATTERN, "")
    for tag_start in map(F.lit, ("<", "</")):
        root_xml = F.replace(
            root_xml,
            or_empty(F.concat(tag_start, F.col("prefix"), F.lit(":"))),
            tag_start,
        )
    roots_df = files_df.withColumn("prefix", prefix).select(
        "file_path", "prefix", root_xml.alias("root")
    )
    wrapped_xml = F.concat(
        F.lit("<whole-file>"), F.col("root"), F.lit("<marker>end</marker></whole-file>")
    )
    parsed_df = with_column_computed_once(
        roots_df,
        "file",
        F.from_xml(wrapped_xml, FILE_SCHEMA, {"ignoreSurroundingSpaces": "false"}),
    )

    feed = F.get("file.feed", 0)
    rejection_rules = [
        (
            F.col("file.marker").isNull() | F.col("file._corrupt_record").isNotNull(),
            "not well-formed XML",
        ),
        (
            ~holds((F.size("file.feed") == 1) & F.col("root").rlike(FEED_ROOT_PATTERN)),
            "not one feed element",
        ),
    ]

    def is_atom_entry(entry: Column) -> Column:
        return F.col("prefix").isNotNull() | (
            F.coalesce(entry["_xmlns"], feed["_xmlns"]) == NAMESPACE
        )

    entries = F.when(
        F.col("reason").isNull(),
        F.transform(F.filter(feed["entry"], is_atom_entry), _extract_entry_fields),
    )
    return parsed_df.withColumn("reason", first_match(rejection_rules)).select(
        "file_path", entries.alias("entries"), "reason"
    )


def _extract_entry_fields(entry: Column) -> Column:
    author_names = F.transform(
        entry["author"], lambda author: or_empty(F.get(author["name"], 0))
    )
    return F.struct(
        *(
            F.nullif(F.get(entry[name], 0), F.lit("")).alias(name)
            for name in ("title", "summary")
        ),
        or_empty(F.get(entry["link"], 0)["_href"]).alias("link"),
        F.coalesce(author_names, F.array()).alias("authors"),
    )
