"""Load research papers from stored Atom feeds, and rank paper search results by citation count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.text import fold, or_empty
from tallyforge.operators.ordering import first_rows, top_rows
from tallyforge.sources.atom import read_feeds
from tallyforge.sources.store import AppendTable, publish_tables
from tallyforge.sources.tables import read_table
from tallyforge.sources.text_files import read_folder, read_stored_files
from tallyforge.workspace import materialize, resolve_output_dir

FOLDER = "feeds"
PAPERS_PER_TOPIC = 5
PAPER_SCHEMA = "file_path string, entry_no int, title string, summary string, link string, authors string, author_count int"


def parse_feeds(files: DataFrame) -> DataFrame:
    """Parse each ``.xml`` file, returning its path with either its ``entries`` or a failure ``reason``."""
    return read_feeds(files.filter(F.col("file_path").endswith(".xml")))


def extract_papers(feeds: DataFrame) -> DataFrame:
    """Explode parsed feeds into one row per entry, numbered from 1 within each file."""
    entries = feeds.select(
        "file_path", F.posexplode_outer("entries").alias("index", "entry")
    )
    return entries.filter(F.col("index").isNotNull()).select(
        "file_path",
        (F.col("index") + 1).alias("entry_no"),
        "entry.title",
        "entry.summary",
        "entry.link",
        F.array_join("entry.authors", "; ").alias("authors"),
        F.size("entry.authors").alias("author_count"),
    )


def load_papers(files: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Return all papers in the files, appending new ones to ``papers`` and reporting unreadable feeds."""
    spark = files.sparkSession
    root = resolve_output_dir(spark, "paper_feed_load", output_dir)
    feeds = materialize(parse_feeds(files))
    publish_tables(
        spark,
        f"{root}/reports",
        {"unreadable_feeds": feeds.select("file_path", "reason").dropna()},
    )
    table = AppendTable(spark, f"{root}/papers", PAPER_SCHEMA)
    table.append(table.not_yet_stored(extract_papers(feeds), ["file_path", "entry_no"]))
    return extract_papers(feeds)


@job
def paper_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the title, summary, link and authors of every entry in the well-formed stored feeds."""
    return load_papers(read_stored_files(spark, data_dir, FOLDER), output_dir)


def papers_from_folder(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Load papers from the feeds under ``<root>/feeds``."""
    return load_papers(read_folder(spark, root, FOLDER), output_dir)


def rank_papers(hits: DataFrame, count: int = PAPERS_PER_TOPIC) -> DataFrame:
    """Return each topic's most cited papers, keeping the latest hit per topic and paper. Ties go to the earlier hit."""
    normalized_df = hits.withColumns(
        {"topic": fold("topic"), "citations": F.coalesce("citations", F.lit(0))}
    )
    latest_hits = first_rows(
        normalized_df.filter(F.col("topic") != ""),
        ["topic", "paper_id"],
        [F.desc("hit_id")],
    )
    authors = or_empty(F.array_join("authors", "; ")).alias("authors")
    ranked_df = top_rows(latest_hits, ["topic"], [F.desc("citations"), "hit_id"], count)
    return ranked_df.select(
        "topic", "rank", "paper_id", "citations", "title", "summary", "link", authors
    )


@job
def paper_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most cited papers per topic, ignoring case and surrounding whitespace in topic names."""
    return rank_papers(read_table(spark, data_dir, "paper_hits"))
