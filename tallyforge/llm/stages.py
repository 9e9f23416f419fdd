"""Pipeline stages for preparing a training corpus, and the runner that chains them.

A stage takes a Spark session, the previous stage's output and the input data directory. Every stage reads only
``DOCUMENT_COLUMNS`` and drops other columns, processes texts of any length in full, and returns an empty DataFrame
for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm import jobs
from tallyforge.llm.decontamination import find_leaks
from tallyforge.llm.line_dedup import index_lines
from tallyforge.llm.simhash import simhash_groups
from tallyforge.operators.ordering import first_rows
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Id lists up to this size are broadcast to filter the corpus during the scan. Larger ones use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the rows that meet the quality threshold, as scored by a model trained on ``data_dir``.

    Rows are scored independently, including duplicates and rows with a null id. Null text is scored as empty text.
    """
    scored = jobs.train_quality_model(spark, data_dir).score(
        docs, keep=DOCUMENT_COLUMNS
    )
    return scored.filter(F.col("score") >= jobs.QUALITY_THRESHOLD).drop("score")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that become blank as a result.

    ``n_chars`` is recomputed. Null and blank texts pass through unchanged, and duplicate rows are cleaned identically.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    cleaned = index_lines(docs).cleaned(docs)
    filtered = cleaned.filter(
        (F.col("n_exact_removed") + F.col("n_near_removed") == 0)
        | F.col("text").rlike(r"(?U)\S")
    )
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return filtered.select(
        "row.doc_id", "text", "row.lang", "row.source", n_chars.alias("n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties on the remaining columns.

    Null and blank texts form one cluster. Rows with a null id are not clustered and are always kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    clusters = simhash_groups(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)
    id_counts = clusters.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    duplicate_ids = materialize_as_parquet(
        id_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    tied_docs = _filter_by_ids(docs, duplicate_ids.filter("stays"), "left_semi")
    return _filter_by_ids(docs, duplicate_ids, "left_anti").unionByName(
        first_rows(tied_docs, ["doc_id"], DOCUMENT_COLUMNS[1:])
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Rows with a null text or id are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return _filter_by_ids(
        docs, materialize_as_parquet(leaks.select("doc_id")), "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row each time a document is sampled into the mixture, with its ``domain``, ``epoch`` and offset.

    The last document of each leaf domain is truncated to ``tokens_taken`` words so the weights are met exactly. Rows
    with a null id or no words are excluded, and duplicate rows count once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS).dropna(subset=["doc_id", "text"])
    sample_struct = F.struct(
        "lang", "source", "domain", "epoch", "tokens", "token_offset", "tokens_taken"
    )
    samples = jobs.select_mixture(
        docs.withColumn("doc_id", F.struct("doc_id", F.hash("text").alias("version")))
    )
    samples = samples.groupBy("doc_id.doc_id", "doc_id.version").agg(
        F.collect_list(sample_struct).alias("uses")
    )
    texts = docs.select(
        "doc_id", F.hash("text").alias("version"), "text"
    ).dropDuplicates(["doc_id", "version"])
    mixture = texts.join(materialize_as_parquet(samples), ["doc_id", "version"]).select(
        "doc_id", "text", F.inline("uses")
    )
    first_words = F.slice(
        F.regexp_extract_all("text", F.lit(r"\G\s*+\S++"), 0),
        1,
        F.col("tokens_taken").cast("int"),
    )
    text = F.when(
        F.col("tokens_taken") < F.col("tokens"), F.array_join(first_words, "")
    ).otherwise(F.col("text"))
    return (
        mixture.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(*DOCUMENT_COLUMNS, "domain", "epoch", "token_offset", "tokens_taken")
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
    return docs


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids = ids_df.select("doc_id")
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )
