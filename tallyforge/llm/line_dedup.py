"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Only DataFrame operations are used. Identical lines are aggregated map-side, so even a line that appears in a third
of the corpus is shuffled only once per task, and only distinct lines enter the edit-distance join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.edit_join import edit_join
from tallyforge.workspace import materialize_as_parquet


@dataclass(frozen=True)
class LineIndex:
    """Materialized tables of a corpus's distinct lines and their near-duplicate pairs.

    ``lines`` has ``line_id``, ``line`` and ``place``, the position of its first occurrence. ``links`` has
    ``shorter_id``, ``longer_id`` and ``distance`` for each pair of distinct lines within the maximum edit distance.
    """

    lines: DataFrame
    links: DataFrame

    def cleaned(self, docs: DataFrame) -> DataFrame:
        """Return each indexed row's deduplicated ``text`` and counts, with its other columns in the ``row`` struct."""
        other_cols = F.struct(
            *(docs[f"`{name}`"] for name in docs.columns if name != "text")
        )
        line_count = (
            F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
        )
        keyed_docs = docs.select(
            _document_key().alias("document"),
            other_cols.alias("row"),
            line_count.alias("n_lines"),
        )
        return keyed_docs.join(self._first_lines(), "document", "left").select(
            "row",
            F.when(F.col("n_lines").isNotNull(), F.coalesce("kept", F.lit(""))).alias(
                "text"
            ),
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
            (F.coalesce("n_lines", F.lit(0)) - F.coalesce("n_first", F.lit(0))).alias(
                "n_exact_removed"
            ),
            F.coalesce("n_near", F.lit(0)).alias("n_near_removed"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def _first_lines(self) -> DataFrame:
        """Rebuild each document from the lines that first occur in it, excluding near duplicates of earlier lines."""
        lines = self.lines.select(
            "place.document", "place.line_no", "line"
        ).repartition("document")
        grouped = lines.groupBy("document").agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("all")
        )
        near_duplicates = F.coalesce("near", F.array().cast("array<int>"))
        retained_lines = F.filter(
            "all", lambda line: ~F.array_contains(near_duplicates, line["line_no"])
        )
        return grouped.join(self._linked_lines(), "document", "left").select(
            "document",
            F.array_join(retained_lines["line"], "\n").alias("kept"),
            F.size("all").cast("long").alias("n_first"),
            F.size(near_duplicates).cast("long").alias("n_near"),
            "n_links",
        )

    def _linked_lines(self) -> DataFrame:
        """Return each document's link count and the line numbers of its near duplicates of earlier lines."""
        positions = self.lines.select("line_id", "place")
        endpoints = self.links.join(positions.toDF("shorter_id", "one"), "shorter_id")
        endpoints = endpoints.join(positions.toDF("longer_id", "other"), "longer_id")
        endpoints = endpoints.select(
            F.posexplode(F.sort_array(F.array("one", "other"))).alias(
                "is_later", "place"
            )
        )
        later_line_numbers = F.collect_set(
            F.when(F.col("is_later") == 1, F.col("place.line_no"))
        )
        return endpoints.groupBy("place.document").agg(
            later_line_numbers.alias("near"), F.count("*").alias("n_links")
        )


def index_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, bucket_limit: int = 1_000
) -> LineIndex:
    """Deduplicate identical lines, then link those with at least ``min_length`` characters within ``max_edits``."""
    if min_length <= max_edits:
        raise ValueError(
            "A line needs more characters than max_edits to be cut into segments"
        )
    numbered = docs.select(_document_key().alias("document"), "text")
    numbered = numbered.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    position = F.struct("document", "line_no")
    # Blank lines are formatting, so group them by position to exempt them from deduplication.
    groups = numbered.groupBy(
        "line", F.when(~F.col("line").rlike(r"(?U)\S"), position).alias("blank_at")
    )
    first_seen = groups.agg(F.min(position).alias("place"))
    lines = materialize_as_parquet(
        first_seen.select(
            F.monotonically_increasing_id().alias("line_id"), "line", "place"
        )
    )
    links = edit_join(
        lines.filter(F.length("line") >= min_length), max_edits, bucket_limit
    )
    return LineIndex(lines, materialize_as_parquet(links))


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 20) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_exact_removed``, ``n_near_removed`` and ``n_links``.

    Lines are split on line feeds and ordered by document id and position. A line is removed if it equals an earlier
    line, or if both have at least ``min_length`` characters and are within ``max_edits``, even if the earlier line is
    also removed. ``n_links`` counts the near-duplicate links of the lines that first occur in the document.

    Blank lines are always preserved. A null text stays null and has no lines, and a text with every line removed
    becomes empty. Lines are compared without truncation. Duplicate rows count as one document and get the same result.
    Null ids sort first, and rows that share an id are ordered by text hash. Extra columns are ignored regardless of
    name. Empty input returns an empty result.
    """
    docs = docs.select("doc_id", "text")
    cleaned = index_lines(docs, max_edits, min_length).cleaned(docs)
    return cleaned.select("row.doc_id", *cleaned.columns[1:])


def _document_key() -> Column:
    return F.struct("doc_id", F.hash("text").alias("version"))
