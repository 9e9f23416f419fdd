"""Batch keyword search over an inverted index.

Scores are dot products of a query's term weights with a document's impacts, and ``sparse_products`` computes only
those that can reach the top k. Documents that share no term with the query tie on score, so only the few that win
the tie-break are needed to pad short result lists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike
from tallyforge.functions.text import words
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import top_rows
from tallyforge.operators.sparse_products import Ranking, compute_candidate_products
from tallyforge.sources import files
from tallyforge.sources.store import VersionedDirectory, write_tables
from tallyforge.workspace import materialize

BM25_K1 = 1.5
BM25_B = 0.75


def search_tokens(text: ColumnLike) -> Column:
    """Tokenize text into lowercase words without stripping punctuation."""
    return words(F.lower(text))


def bm25_idf(num_docs: int, doc_freq: Column) -> Column:
    """Return the BM25 inverse document frequency of a term that occurs in ``doc_freq`` documents."""
    return F.log((num_docs - doc_freq + 0.5) / (doc_freq + 0.5) + 1)


def tfidf_idf(num_docs: int, doc_freq: Column) -> Column:
    """Return the TF-IDF inverse document frequency of a term that occurs in ``doc_freq`` documents."""
    return F.log(num_docs / (doc_freq + 1)) + 1


@dataclass(frozen=True)
class Index:
    """An inverted index.

    * ``postings``: ``doc``, ``term``, ``tf``, and the document's ``length`` and TF-IDF ``norm``, denormalized
      so that a search needs a single join.
    * ``terms``: ``term``, ``df``, ``occurrences``, ``bm25_idf`` and ``tfidf_idf``.
    * ``documents``: ``doc``, ``length`` and ``norm``, including documents without tokens.
    """

    postings: DataFrame
    terms: DataFrame
    documents: DataFrame
    size: int
    mean_length: float

    @classmethod
    def build(cls, documents: DataFrame) -> Index:
        """Build an index from a DataFrame with a unique ``doc`` key and a ``tokens`` array."""
        term_counts = materialize(
            documents.withColumn("length", F.size("tokens"))
            .select("doc", "length", F.explode_outer("tokens").alias("term"))
            .groupBy("doc", "length", "term")
            .agg(F.count("term").alias("tf"))
        )
        num_docs, num_tokens = term_counts.agg(
            F.count_distinct("doc"), F.sum("tf")
        ).first()
        doc_freq = F.col("df")
        terms = materialize(
            term_counts.filter(F.col("term").isNotNull())
            .groupBy("term")
            .agg(F.count("*").alias("df"), F.sum("tf").alias("occurrences"))
            .withColumns(
                {
                    "bm25_idf": bm25_idf(num_docs, doc_freq),
                    "tfidf_idf": tfidf_idf(num_docs, doc_freq),
                }
            )
        )
        weighted = lookup_join(
            term_counts, terms.select("term", "tfidf_idf"), ["term"], spread_by=["doc"]
        )
        norm = F.sqrt(
            F.coalesce(F.sum((F.col("tf") * F.col("tfidf_idf")) ** 2), F.lit(0.0))
        )
        doc_stats = materialize(
            weighted.groupBy("doc", "length").agg(norm.alias("norm"))
        )
        postings = term_counts.filter(F.col("term").isNotNull()).join(
            doc_stats.select("doc", "norm"), "doc"
        )
        return cls(
            postings,
            terms,
            doc_stats,
            num_docs,
            num_tokens / num_docs if num_docs else 0.0,
        )

    def save(self, root: str) -> None:
        """Replace the index stored under ``root``."""
        spark = self.terms.sparkSession
        with VersionedDirectory(spark, root).publish() as version_dir:
            postings = self.postings.sortWithinPartitions("term")
            write_tables(
                version_dir,
                {
                    "postings": postings,
                    "terms": self.terms,
                    "documents": self.documents,
                },
            )
            files.write_json(
                spark,
                f"{version_dir}/corpus.json",
                {"size": self.size, "mean_length": self.mean_length},
            )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Index:
        """Load the latest version of the index stored under ``root``."""
        version_dir = VersionedDirectory(spark, root).latest("search index")
        tables = (
            spark.read.parquet(f"{version_dir}/{name}")
            for name in ("postings", "terms", "documents")
        )
        return cls(*tables, **files.read_json(spark, f"{version_dir}/corpus.json"))


def search_bm25(
    index: Index, queries: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Return the top-k documents for each query by BM25 score.

    ``queries`` has a unique ``query`` key and a ``tokens`` array. Repeated tokens count once per occurrence.
    """
    relative_length = F.try_divide("length", F.lit(index.mean_length))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    saturated_tf = F.col("tf") * (BM25_K1 + 1) / (F.col("tf") + length_norm)
    weight = F.col("asked") * F.col("bm25_idf")
    return _top_k_hits(
        index, queries, weight, saturated_tf, {"bm25": F.col("total")}, ranking
    ).drop("method")


def search_tfidf(
    index: Index,
    queries: DataFrame,
    ranking: Ranking = Ranking(),
    methods: Sequence[str] = ("cosine",),
) -> DataFrame:
    """Return the top-k documents for each ``query`` and ``method``, comparing L2-normalized TF-IDF vectors.

    ``cosine`` scores by dot product and ``euclidean`` by negative distance. Out-of-vocabulary query tokens
    are ignored, and a vector without terms stays zero.
    """
    idf = F.col("tfidf_idf")
    weight = F.col("asked") * idf * idf / F.col("query_norm")
    impact = F.col("tf") / F.col("norm")
    squared_norms = F.signum("query_norm") + F.signum("norm")
    scores = {
        "cosine": F.col("total"),
        "euclidean": -F.sqrt(
            F.greatest(squared_norms - 2 * F.col("total"), F.lit(0.0))
        ),
    }
    return _top_k_hits(
        index,
        queries,
        weight,
        impact,
        {name: scores[name] for name in methods},
        ranking,
    )


def _top_k_hits(
    index: Index,
    queries: DataFrame,
    weight: Column,
    impact: Column,
    scores: Mapping[str, Column],
    ranking: Ranking,
) -> DataFrame:
    """Return the top-k hits for each query and scoring ``method``.

    Each score must increase with ``total``, the sum of weight times impact over the shared terms.
    """

    def score_pairs(pairs: DataFrame) -> DataFrame:
        by_method = (
            F.struct(F.lit(name).alias("method"), score.alias("score"))
            for name, score in scores.items()
        )
        return pairs.select("query", "doc", F.inline(F.array(*by_method)))

    query_terms = materialize(_query_terms(index, queries))
    known = query_terms.filter(F.col("tfidf_idf").isNotNull()).select(
        "query", "term", weight.alias("weight")
    )
    products = compute_candidate_products(
        known, index.postings.select("doc", "term", impact.alias("impact")), ranking
    )
    # A matching query and document both have terms, so both vectors have unit length.
    matches = ranking.best(
        score_pairs(products.totals.selectExpr("*", "1 AS query_norm", "1 AS norm")),
        "method",
    )
    norms = query_terms.filter("leads").select("query", "query_norm")
    padding = score_pairs(
        norms.select(
            "*", F.inline(_tie_break_docs(index, ranking)), F.lit(0.0).alias("total")
        )
    )
    candidates = (
        matches.drop("rank")
        .unionByName(padding)
        .repartition("query")
        .groupBy("query", "doc", "method")
    )
    return ranking.best(candidates.agg(F.max("score").alias("score")), "method")


def _query_terms(index: Index, queries: DataFrame) -> DataFrame:
    """Return each query's term frequencies (``asked``) and IDF weights. ``leads`` flags one row per query."""
    tokens = queries.repartition("query").select(
        "query", F.explode_outer("tokens").alias("term")
    )
    term_counts = tokens.groupBy("query", "term").agg(F.count("*").alias("asked"))
    weights = index.terms.select("term", "bm25_idf", "tfidf_idf")
    # A query's terms come from a single text, so each window partition is no larger than one input row.
    query_window = Window.partitionBy("query")
    squared_norm = F.sum((F.col("asked") * F.col("tfidf_idf")) ** 2).over(query_window)
    return lookup_join(term_counts, weights, ["term"], spread_by=["query"]).withColumns(
        {
            "query_norm": F.sqrt(F.coalesce(squared_norm, F.lit(0.0))),
            "leads": F.row_number().over(query_window.orderBy("term")) == 1,
        }
    )


def _tie_break_docs(index: Index, ranking: Ranking) -> Column:
    """Return a constant array of the first k non-empty and first k empty documents by tie-break order."""
    top_docs = top_rows(
        index.documents, [F.col("norm") > 0], [ranking.tie_break()], ranking.count
    )
    collected = top_docs.select(
        F.collect_list(F.struct("doc", "norm")).alias("winners")
    )
    docs_json = collected.select(F.to_json("winners")).first()[0]
    return F.from_json(F.lit(docs_json), collected.schema["winners"].dataType)
