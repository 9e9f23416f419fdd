"""Embed tickets, papers and policy sections with a sentence encoder, and search them by vector similarity."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.operators.matrices import mix_bits
from tallyforge.operators.user_code import Encoder, embed_texts
from tallyforge.operators.vector_index import VectorIndex
from tallyforge.parallel import run_concurrently
from tallyforge.plans.helpdesk import papers
from tallyforge.plans.helpdesk.policies import policy_sections
from tallyforge.plans.helpdesk.tickets import load_search_queries, ticket_texts
from tallyforge.sources.tables import union_all
from tallyforge.sources.text_files import read_stored_files
from tallyforge.workspace import materialize, resolve_output_dir

COLLECTIONS = ("tickets", "papers", "policies")
HITS_PER_COLLECTION = 3
TARGET_RECALL = 0.95


def spelling_encoder(dimensions: int = 384) -> Encoder:
    """Return a trigram hashing encoder that needs no model files. It captures lexical, not semantic, similarity."""

    def encode(texts: list[str]) -> np.ndarray:
        padded = [f" {' '.join(text.lower().split())} ".encode() for text in texts]
        text_bytes = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint64)
        row_indices = np.repeat(np.arange(len(texts)), list(map(len, padded)))
        buckets = (
            mix_bits(text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:])
            % dimensions
        ).astype(np.int64)
        flat_indices = (row_indices[2:] * dimensions + buckets)[
            row_indices[:-2] == row_indices[2:]
        ]
        return np.sqrt(
            np.bincount(flat_indices, minlength=len(texts) * dimensions).reshape(
                len(texts), dimensions
            )
        )

    return encode


def knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union tickets, papers and policy sections into rows of ``collection``, ``id``, ``title`` and ``text``."""
    entries = papers.extract_papers(
        papers.parse_feeds(read_stored_files(spark, data_dir, papers.FOLDER))
    )
    collections = (
        ticket_texts(spark, data_dir),
        entries.select(
            F.concat_ws("#", "file_path", "entry_no"),
            "title",
            F.concat_ws(" ", "title", "summary"),
        ),
        policy_sections(spark, data_dir).select(
            F.concat_ws("#", "file_path", "chunk_no"),
            F.substring_index("text", "\n", 1),
            "text",
        ),
    )
    return union_all(
        df.toDF("id", "title", "text").withColumn("collection", F.lit(name))
        for name, df in zip(COLLECTIONS, collections)
    )


def _embed_nonzero(
    df: DataFrame, text_col: str, load_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Embed ``text_col`` and drop zero vectors, for which cosine similarity is undefined."""
    vectors = materialize(embed_texts(df, text_col, load_encoder).drop(text_col))
    return vectors.filter(F.exists("vector", lambda x: x != 0))


def store_embeddings(
    documents: DataFrame,
    root: str,
    load_encoder: Callable[[], Encoder],
    tuning_queries: DataFrame,
    recall: float = TARGET_RECALL,
) -> None:
    """Embed a knowledge base and rebuild each collection's index, tuned to reach ``recall`` on the ``query`` texts."""
    vectors = _embed_nonzero(documents, "text", load_encoder)
    query_vectors = _embed_nonzero(
        tuning_queries.selectExpr("query AS id", "query"), "query", load_encoder
    )

    def build_index(name: str) -> None:
        index = VectorIndex.build(
            vectors.filter(F.col("collection") == name), f"{root}/{name}"
        )
        index.tune(query_vectors, HITS_PER_COLLECTION, recall)

    run_concurrently(
        documents.sparkSession, (partial(build_index, name) for name in COLLECTIONS)
    )


def search_embeddings(
    queries: DataFrame,
    root: str,
    load_encoder: Callable[[], Encoder],
    k: int = HITS_PER_COLLECTION,
) -> DataFrame:
    """Return the top ``k`` documents by cosine similarity from each collection's index for each distinct ``query``.

    For unit vectors, cosine similarity and Euclidean distance produce the same ranking.
    """
    spark = queries.sparkSession
    query_vectors = _embed_nonzero(
        queries.selectExpr("query AS id", "query"), "query", load_encoder
    )

    def search(name: str) -> DataFrame:
        return VectorIndex.load(spark, f"{root}/{name}").search(query_vectors, k).hits

    similarity = "1 - distance * distance / 2 AS similarity"
    return union_all(
        run_concurrently(spark, (partial(search, name) for name in COLLECTIONS))
    ).selectExpr(
        "query_id AS query",
        "collection",
        "rank",
        "neighbour_id AS document",
        "title",
        similarity,
    )


@job
def semantic_text_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_encoder: Callable[[], Encoder] = spelling_encoder,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Embed and index the knowledge base, and run every logged query against each collection.

    ``load_encoder`` is called once per task and returns a function that maps a list of texts to their vectors.
    """
    root = resolve_output_dir(spark, "semantic_text_search", output_dir)
    queries = materialize(load_search_queries(spark, data_dir))
    store_embeddings(
        knowledge_base(spark, data_dir), root, load_encoder, queries, recall
    )
    return search_embeddings(queries, root, load_encoder)
