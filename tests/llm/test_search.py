"""Tests for sharded block-max WAND search against brute-force scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyforge.llm.search import build_index
from tallyforge.llm.wand import Shard
from tests.llm.corpora import TEXT_SCHEMA, generate_vocabulary, add_conflicting_columns
from tests.support import assert_same_rows

QUERY_SCHEMA = "query_id long, text string"


def brute_force_bm25(rows, queries, k, k1=1.2, b=0.75):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_frequency = Counter(term for _, terms in doc_terms for term in terms)
    idf = {
        term: math.log(1 + (len(doc_terms) - n + 0.5) / (n + 0.5))
        for term, n in doc_frequency.items()
    }
    mean_length = sum(terms.total() for _, terms in doc_terms) / len(doc_terms)
    hits = []
    for query_id, query_terms in {
        query_id: count_terms(text)
        for query_id, text in queries
        if query_id is not None
    }.items():
        scored = []
        for doc_id, terms in doc_terms:
            length_norm = k1 * (1 - b + b * terms.total() / mean_length)
            score = sum(
                query_terms[t] * idf[t] * terms[t] * (k1 + 1) / (terms[t] + length_norm)
                for t in query_terms.keys() & terms
            )
            scored += [(-round(score, 6), doc_id)] if score else []
        hits += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("partitions, block_terms", [(1, 10**6), (40, 400)])
def test_hits_match_brute_force_across_shard_counts_and_query_block_sizes(
    table, partitions, block_terms
):
    rng = random.Random(0)
    words = generate_vocabulary(0, 1_500)
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.randint(1, 80)))
        for _ in range(1_000)
    ]
    rows = [
        (doc_id, texts[0] if doc_id % 3 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]
    queries = rows[::50] + [(2_000, words[0]), (2_001, f"{words[-1]} unknown")]
    index = build_index(table(TEXT_SCHEMA, rows).repartition(partitions))
    assert index.n_shards >= partitions
    hits_df = index.search(table(QUERY_SCHEMA, queries), k=7, block_terms=block_terms)
    assert_same_rows(hits_df.collect(), brute_force_bm25(rows, queries, 7))


def test_extra_query_blocks_do_not_add_index_scans(table, stored_plans):
    rng = random.Random(2)
    words = generate_vocabulary(2, 300)
    rows = [(doc_id, " ".join(rng.sample(words, 20))) for doc_id in range(200)]
    index = build_index(table(TEXT_SCHEMA, rows))

    def count_stored_plans(num_queries):
        stored_plans.clear()
        assert (
            index.search(
                table(QUERY_SCHEMA, rows[:num_queries]), k=1, block_terms=40
            ).count()
            == num_queries
        )
        return len(stored_plans)

    assert count_stored_plans(2) == count_stored_plans(40)


def test_pruning_skips_most_documents():
    rng = np.random.default_rng(1)
    num_docs = 8_000
    num_terms = 30
    occurrence_mask = (
        rng.random((num_terms, num_docs)) < 1 / np.arange(1, num_terms + 1)[:, None]
    )
    impacts = rng.uniform(0.5, 2, (num_terms, num_docs)) * occurrence_mask
    postings = np.nonzero(impacts)
    shard = Shard.of(
        np.arange(num_docs),
        np.arange(num_terms),
        np.bincount(postings[0]),
        postings[1],
        impacts[postings],
    )
    term_indices = np.array([0, 3, 12, 25])
    weights = np.array([0.1, 1.4, 2.5, 3.2])
    doc_ids, _, num_pivots = shard.top(term_indices, weights, 10, threshold=0.0)
    assert list(doc_ids) == list(np.argsort(-(weights @ impacts[term_indices]))[:10])
    assert num_pivots < num_docs / 10


def test_long_queries_score_few_documents_individually_or_batched():
    rng = np.random.default_rng(3)
    num_docs = 2_001
    num_terms = 400
    num_queries = 150
    impacts = rng.uniform(0.5, 2, (num_terms, num_docs))
    impacts *= (
        rng.random((num_terms, num_docs)) < 10 / np.arange(10, num_terms + 10)[:, None]
    )
    postings = np.nonzero(impacts)
    shard = Shard.of(
        np.arange(num_docs),
        np.arange(num_terms),
        np.bincount(postings[0]),
        postings[1],
        impacts[postings],
    )
    term_indices = np.array(
        [rng.choice(num_terms, 120, replace=False) for _ in range(num_queries)]
    )
    weights = rng.uniform(0.5, 3, term_indices.shape)
    assert shard.top(term_indices[0], weights[0], 10, threshold=0.0)[2] < 50
    results = list(
        shard.top_of_each(
            np.arange(num_queries + 1) * 120,
            term_indices.ravel(),
            weights.ravel(),
            10,
            np.zeros(num_queries),
        )
    )
    assert sorted(query for query, *_ in results) == list(range(num_queries))
    for query, doc_ids, scores, num_pivots in results:
        expected_scores = (weights[query] @ impacts[term_indices[query]]).round(6)
        assert (
            list(doc_ids) == list(np.argsort(-expected_scores, kind="stable")[:10])
            and num_pivots < 50
        )
        np.testing.assert_allclose(scores, expected_scores[doc_ids])


def test_handles_edge_case_rows(table):
    long_text = "filler " * 200_000 + "Nadel"
    rows = [
        (1, None),
        (2, ""),
        *[(3, "Äpfel, äpfel!")] * 2,
        (None, "nadel"),
        (4, long_text),
        (5, "nadel"),
    ]
    queries = [
        (1, None),
        (2, "?"),
        (3, "ÄPFEL"),
        (3, "ÄPFEL"),
        (None, "nadel"),
        (4, "nadel"),
        (5, long_text),
    ]
    index = build_index(add_conflicting_columns(table(TEXT_SCHEMA, rows)))
    hits_df = index.search(add_conflicting_columns(table(QUERY_SCHEMA, queries)))
    assert_same_rows(hits_df.collect(), brute_force_bm25(rows, queries, 10))


def test_empty_inputs_return_no_hits(table):
    assert (
        build_index(table(TEXT_SCHEMA, []))
        .search(table(QUERY_SCHEMA, [(1, "word")]))
        .collect()
        == []
    )
    assert (
        build_index(table(TEXT_SCHEMA, [(1, "word")]))
        .search(table(QUERY_SCHEMA, []))
        .collect()
        == []
    )
