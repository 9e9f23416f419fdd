"""Tests for hierarchical token budgets and the token prefixes selected to fill them."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyforge.llm.mixing import Level, mix_sources
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows

SIZE_SCHEMA = "doc_id long, area string, lang string, size long"
LEVELS = [
    Level("area", {"web": 3, "books": 1, "spam": 0}),
    Level("lang", {"en": 2, ("books", "en"): 1}),
]
AVAILABLE_SIZES = {
    ("web", "en"): 9_000,
    ("web", "de"): 100,
    ("books", "en"): 200,
    ("books", "fr"): 800,
    ("spam", "en"): 500,
}


@pytest.fixture
def corpus(table):
    rng, rows = random.Random(0), []
    for leaf, available_tokens in AVAILABLE_SIZES.items():
        boundaries = [
            0,
            *sorted(rng.sample(range(1, available_tokens), available_tokens // 20)),
            available_tokens,
        ]
        rows += [(*leaf, end - start) for start, end in zip(boundaries, boundaries[1:])]
    return table(SIZE_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])


@pytest.mark.parametrize(
    "total, web_en, web_de, books_en, books_fr",
    [
        (400, 200, 100, 50, 50),
        # German web text and English books are exhausted. Siblings cover the shortfall, so the area ratio stays 3:1.
        (4_000, 2_800, 200, 400, 600),
        # Web exceeds its weighted share only once all books are exhausted.
        (12_000, 9_800, 200, 400, 1_600),
        (99_000, 18_000, 200, 400, 1_600),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    corpus, total, web_en, web_de, books_en, books_fr
):
    budgets_df = mix_sources(corpus, LEVELS, F.col("size"), total, max_epochs=2).budgets
    assert {tuple(row.path): row.budget for row in budgets_df.collect()} == dict(
        zip(AVAILABLE_SIZES, [web_en, web_de, books_en, books_fr, 0])
    )


def test_each_leaf_selects_exact_prefix_of_its_epochs(corpus):
    mixture = mix_sources(corpus, LEVELS, F.col("size"), 12_001)
    selection = mixture.selection.toPandas().assign(
        path=lambda pdf: pdf.path.map(tuple)
    )
    budgets = {tuple(row.path): row.budget for row in mixture.budgets.collect()}
    assert selection.tokens_taken.sum() == 12_001
    for leaf, leaf_rows in selection.sort_values("token_offset").groupby("path"):
        assert leaf_rows.tokens_taken.sum() == budgets[leaf]
        assert list(leaf_rows.token_offset) == list(
            accumulate(leaf_rows.tokens[:-1], initial=0)
        )
        assert (leaf_rows.tokens_taken == leaf_rows.tokens)[:-1].all()
        assert (
            leaf_rows.epoch == leaf_rows.token_offset // AVAILABLE_SIZES[leaf]
        ).all()
        assert not leaf_rows.duplicated(["doc_id", "epoch"]).any()
    books = selection[selection.path == ("books", "fr")].sort_values("token_offset")
    assert list(books[books.epoch == 0].doc_id) != list(books[books.epoch == 1].doc_id)


def test_selection_depends_on_seed_not_partitioning(corpus):
    def collect_selection(df, seed):
        return sorted(
            mix_sources(df, LEVELS, F.col("size"), 2_000, seed=seed).selection.collect()
        )

    assert (
        collect_selection(corpus.repartition(7), 1)
        == collect_selection(corpus, 1)
        != collect_selection(corpus, 2)
    )


def test_handles_edge_case_rows(table):
    rows = [
        (1, None, None, 10),
        (1, None, None, 10),
        (2, "books", "en", 10**10),
        (3, "web", "en", None),
        (4, "web", "en", 0),
        (None, "web", "en", 7),
    ]
    selection_df = mix_sources(
        add_conflicting_columns(table(SIZE_SCHEMA, rows)), LEVELS, F.col("size"), 30
    ).selection
    assert_same_rows(
        selection_df.collect(),
        [
            (1, [None, None], 0, 10, 0, 10),
            (1, [None, None], 1, 10, 10, 5),
            (2, ["books", "en"], 0, 10**10, 0, 15),
        ],
    )


def test_empty_input_returns_empty_mixture(table):
    assert (
        mix_sources(table(SIZE_SCHEMA, []), LEVELS, F.col("size")).selection.collect()
        == []
    )
