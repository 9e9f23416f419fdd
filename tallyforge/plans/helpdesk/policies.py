"""Split policy handbooks into sections, and retrieve the sections relevant to each email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.text import blank_to_null
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.retrieval import Index, search_tfidf, search_tokens
from tallyforge.operators.sparse_products import Ranking
from tallyforge.plans.content.messages import messages_of
from tallyforge.sources.store import AppendTable
from tallyforge.sources.tables import spread
from tallyforge.sources.text_files import read_stored_files
from tallyforge.workspace import materialize, resolve_output_dir

CHUNK_SCHEMA = "file_path string, chunk_no int, text string"
CONTEXT_RANKING = Ranking(count=2, decimals=6, greater_key_wins=False)


def split_sections(files: DataFrame) -> DataFrame:
    """Split each file before every line starting with ``##``, and return the non-empty chunks numbered from 1."""
    chunks = F.array_compact(
        F.transform(F.split("body", r"\n(?=##)"), lambda chunk: blank_to_null(chunk))
    )
    exploded_df = files.select("file_path", F.posexplode(chunks).alias("index", "text"))
    return exploded_df.select(
        "file_path", (F.col("index") + 1).alias("chunk_no"), "text"
    )


def policy_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of all stored handbooks."""
    return split_sections(read_stored_files(spark, data_dir, "policies"))


@job
def policy_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all handbook sections, appending new ones to the policy table."""
    sections = materialize(policy_sections(spark, data_dir))
    table = AppendTable(
        spark, resolve_output_dir(spark, "policy_chunks", output_dir), CHUNK_SCHEMA
    )
    table.append(table.not_yet_stored(sections, sections.columns))
    return sections


def attach_context(
    emails: DataFrame, sections: DataFrame, ranking: Ranking = CONTEXT_RANKING
) -> DataFrame:
    """Return each email's top sections by TF-IDF cosine similarity, concatenated as ``context``, with ``best_score``."""
    chunks = materialize(
        sections.select(F.struct("file_path", "chunk_no").alias("doc"), "text")
    )
    index = Index.build(chunks.select("doc", search_tokens("text").alias("tokens")))
    queries = emails.select(
        F.col("message_id").alias("query"), search_tokens("body").alias("tokens")
    )
    hits = search_tfidf(index, queries, ranking)
    ranked_texts = F.sort_array(F.collect_list(F.struct("rank", "text")))["text"]
    contexts = (
        lookup_join(hits, chunks, ["doc"], spread_by=["query"], how="inner")
        .groupBy(F.col("query").alias("message_id"))
        .agg(
            F.max("score").alias("best_score"),
            F.array_join(ranked_texts, "\n\n").alias("context"),
        )
    )
    return (
        contexts
        if index.size
        else emails.select("message_id").join(contexts, "message_id", "left")
    )


@job
def policy_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the two policy sections most relevant to each email, as context for a reply."""
    return attach_context(
        spread(messages_of(spark, data_dir, "email", "body")),
        policy_sections(spark, data_dir),
    )
