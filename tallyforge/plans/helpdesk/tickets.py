"""Load helpdesk tickets (one per JSON file), index them, and run the logged search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.json_text import json_object
from tallyforge.functions.text import or_empty
from tallyforge.operators.cleaning import with_column_computed_once
from tallyforge.operators.joins import salted_join
from tallyforge.operators.retrieval import (
    Index,
    search_bm25,
    search_tfidf,
    search_tokens,
)
from tallyforge.sources.store import publish_tables
from tallyforge.sources.tables import read_table
from tallyforge.sources.text_files import file_stem, read_folder, read_stored_files
from tallyforge.workspace import materialize, resolve_output_dir

FOLDER = "tickets"
SEARCHED_FIELDS = ("title", "description")
TEXT_FIELDS = (
    *SEARCHED_FIELDS,
    "status",
    "priority",
    "category",
    "department",
    "assigned_to",
    "created_date",
    "updated_date",
    "reporter",
)


def _parse(files: DataFrame, *fields: str) -> DataFrame:
    """Return each ``.json`` file's path and parsed ``ticket``, which is null unless the file is a single JSON object."""
    json_files = files.filter(F.lower("file_path").endswith(".json"))
    return with_column_computed_once(
        json_files, "ticket", json_object("body", fields)
    ).select("file_path", "ticket")


def load_tickets(files: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Parse tickets from the files. Malformed files are skipped and reported in ``skipped_files``."""
    spark = files.sparkSession
    parsed_df = materialize(_parse(files, "ticket_id", *TEXT_FIELDS, "tags"))
    skipped_df = parsed_df.filter(F.col("ticket").isNull()).select(
        "file_path", F.lit("not one JSON object").alias("reason")
    )
    publish_tables(
        spark,
        resolve_output_dir(spark, "ticket_load", output_dir),
        {"skipped_files": skipped_df},
    )
    return parsed_df.filter(F.col("ticket").isNotNull()).select(
        "file_path",
        F.coalesce("ticket.ticket_id", file_stem("file_path")).alias("ticket_id"),
        *(or_empty(f"ticket.{name}").alias(name) for name in TEXT_FIELDS),
        or_empty(F.array_join(F.from_json("ticket.tags", "array<string>"), ",")).alias(
            "tags"
        ),
    )


@job
def ticket_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one row per valid stored ticket file; IDs default to the file stem and text fields to an empty string."""
    return load_tickets(read_stored_files(spark, data_dir, FOLDER), output_dir)


def tickets_from_folder(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Load one row per valid ticket file under ``<root>/tickets``."""
    return load_tickets(read_folder(spark, root, FOLDER), output_dir)


def ticket_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid ticket's path as ``doc``, its ``title``, and its combined title and description as ``text``."""
    parsed_df = _parse(read_stored_files(spark, data_dir, FOLDER), *SEARCHED_FIELDS)
    return parsed_df.filter(F.col("ticket").isNotNull()).select(
        F.col("file_path").alias("doc"),
        or_empty("ticket.title").alias("title"),
        F.concat_ws(" ", "ticket.title", "ticket.description").alias("text"),
    )


def _build_index(tickets: DataFrame) -> Index:
    return Index.build(tickets.select("doc", search_tokens("text").alias("tokens")))


@job
def ticket_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the search index, replacing any existing one, and return its terms with their weights."""
    index = _build_index(ticket_texts(spark, data_dir))
    index.save(resolve_output_dir(spark, "ticket_index", output_dir))
    return index.terms


def load_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct normalized user search queries as ``query`` and ``tokens``."""
    requests = read_table(spark, data_dir, "assistant_requests").filter(
        F.col("app") == "search"
    )
    queries = requests.select(
        F.array_join(search_tokens("command"), " ").alias("query")
    ).distinct()
    return queries.filter(F.col("query") != "").withColumn(
        "tokens", F.split("query", " ")
    )


@job
def ticket_search_bm25(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the top five tickets by BM25 for each logged query, using the index in ``index_dir`` or a new one."""
    tickets = materialize(ticket_texts(spark, data_dir))
    index = Index.load(spark, index_dir) if index_dir else _build_index(tickets)
    hits = materialize(search_bm25(index, load_search_queries(spark, data_dir)))
    hits_with_titles = salted_join(
        hits, tickets.select("doc", "title"), ["doc"], spread_by=["query"]
    )
    return hits_with_titles.selectExpr(
        "query", "rank", "doc AS file_path", "score", "title"
    )


@job
def ticket_search_tfidf(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return each logged query's top five tickets by TF-IDF cosine similarity and five nearest by Euclidean distance."""
    index = (
        Index.load(spark, index_dir)
        if index_dir
        else _build_index(ticket_texts(spark, data_dir))
    )
    hits = search_tfidf(
        index, load_search_queries(spark, data_dir), methods=("cosine", "euclidean")
    )
    return hits.selectExpr("query", "method", "rank", "doc AS file_path", "score")
