"""Tests that pruned keyword search matches brute force while scoring few candidates. All texts are synthetic."""

import math
import random
import re

import numpy as np
import pytest

from tallyforge.operators import retrieval, sparse_products
from tallyforge.operators.sparse_products import Ranking, compute_candidate_products
from tests.support import assert_same_rows, physical_plan


def generate_skewed_texts(seed, count, max_words):
    """Generate texts with skewed word frequencies. One word appears in every text, and a third are duplicates."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    texts = [
        ["everywhere", *rng.choices(words, weights, k=rng.randint(0, max_words))]
        for _ in range(count)
    ]
    return [texts[0] if i % 3 == 0 else text for i, text in enumerate(texts)]


def reference_scores(documents, queries):
    """Compute the full query-by-document score matrix for each scoring method."""
    terms = sorted({word for text in documents for word in text})
    doc_tf, query_tf = (
        np.array([list(map(text.count, terms)) for text in texts])
        for texts in (documents, queries)
    )
    num_docs = len(doc_tf)
    doc_freq = (doc_tf > 0).sum(axis=0)
    doc_lengths = doc_tf.sum(axis=1, keepdims=True)
    saturated_tf = (
        doc_tf * 2.5 / (doc_tf + 1.5 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    )

    def to_unit_tfidf(counts):
        weights = counts * (np.log(num_docs / (doc_freq + 1)) + 1)
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
        )

    return {
        "bm25": query_tf
        * np.log((num_docs - doc_freq + 0.5) / (doc_freq + 0.5) + 1)
        @ saturated_tf.T,
        "cosine": to_unit_tfidf(query_tf) @ to_unit_tfidf(doc_tf).T,
        "euclidean": -np.linalg.norm(
            to_unit_tfidf(query_tf)[:, None] - to_unit_tfidf(doc_tf), axis=2
        ),
    }


@pytest.mark.parametrize(
    "documents, queries, block_rows, ranking",
    [
        (500, 60, 10**6, Ranking()),
        (90, 300, 10**6, Ranking(2, 1, False)),
        (300, 100, 10, Ranking(3, 2)),
    ],
    ids=["few queries", "few documents and coarse scores", "both large"],
)
def test_pruned_search_matches_brute_force(
    table, monkeypatch, documents, queries, block_rows, ranking
):
    monkeypatch.setattr(sparse_products, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(sparse_products, "TILE_ROWS", 25)
    documents = [*generate_skewed_texts(0, documents, 12), [], ["rare"]]
    queries = [
        *generate_skewed_texts(1, queries, 5),
        [],
        ["unknown"],
        ["everywhere"],
        ["rare", "everywhere"],
    ]
    index = retrieval.Index.build(
        table("doc long, tokens array<string>", enumerate(documents))
    )
    queries_df = table("query long, tokens array<string>", enumerate(queries))
    tfidf_hits = retrieval.search_tfidf(
        index, queries_df, ranking, ["cosine", "euclidean"]
    )
    hits = tfidf_hits.unionByName(
        retrieval.search_bm25(index, queries_df, ranking).selectExpr(
            "*", "'bm25' AS method"
        )
    )

    expected = []
    sign = -1 if ranking.greater_key_wins else 1
    for method, scores in reference_scores(documents, queries).items():
        for query, doc_scores in enumerate(scores.round(ranking.decimals).tolist()):
            top_docs = sorted(
                range(len(doc_scores)), key=lambda doc: (-doc_scores[doc], sign * doc)
            )[: ranking.count]
            expected += [
                (method, query, rank, doc, doc_scores[doc])
                for rank, doc in enumerate(top_docs, 1)
            ]
    assert_same_rows(
        hits.select("method", "query", "rank", "doc", "score").collect(), expected
    )


@pytest.mark.parametrize(
    "impact",
    ["1d", "1 / (1 + id % 7)", "rand(1)"],
    ids=["equal", "few values", "all different"],
)
def test_prunes_candidates_for_term_in_every_document(wide_spark, impact):
    num_docs, num_queries = 20_000, 400
    common_term_df = wide_spark.range(num_docs).selectExpr(
        "id AS doc", "-1L AS term", f"{impact} AS impact"
    )
    postings_df = common_term_df.union(
        wide_spark.range(num_docs).selectExpr("id", "id div 2", "1d")
    )
    queries_df = wide_spark.range(num_queries).selectExpr(
        "id AS query", "explode(array(-1, id)) AS term", "1d AS weight"
    )
    products = compute_candidate_products(queries_df, postings_df, Ranking(count=5))
    assert products.matches.count() < num_queries * 20 * math.log(num_docs)


@pytest.mark.parametrize("documents, queries", [(600, 40), (40, 600)])
def test_matching_pairs_are_not_shuffled_if_one_side_is_small(
    wide_spark, stored_plans, documents, queries
):
    tokens_expr = "array('everywhere', string(id % 20)) AS tokens"
    index = retrieval.Index.build(
        wide_spark.range(documents).selectExpr("id AS doc", tokens_expr)
    )
    queries_df = wide_spark.range(queries).selectExpr("id AS query", tokens_expr)
    hits = retrieval.search_bm25(index, queries_df, Ranking(count=2))
    plans = [*stored_plans, physical_plan(hits)]
    expected = [
        (query, rank, documents - 20 * rank + query % 20)
        for query in range(queries)
        for rank in (1, 2)
    ]
    assert_same_rows(hits.select("query", "rank", "doc").collect(), expected)

    join_pattern = re.compile(r"BroadcastHashJoin \[term.*Inner")
    plan_prefixes = [
        plan[: match.start()] for plan in plans for match in join_pattern.finditer(plan)
    ]
    assert plan_prefixes and all(
        "WindowGroupLimit" in prefix.rpartition("Exchange")[2]
        for prefix in plan_prefixes
    )
