"""Tests for local alignment and benchmark leak detection against a brute-force reference."""

import random

import numpy as np
import pytest

from tallyforge.llm import decontamination
from tallyforge.llm.alignment import smith_waterman
from tallyforge.llm.decontamination import MatchConfig, find_leaks
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_score(item, passage):
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best, prev_row = max(best, *row), row
    return best


def test_smith_waterman_matches_reference():
    rng = np.random.default_rng(0)
    items = [rng.integers(2, 8, rng.integers(1, 15)) for _ in range(300)]
    passages = [rng.integers(2, 8, rng.integers(1, 70)) for _ in items]
    for item, passage, (score, start, end) in zip(
        items, passages, smith_waterman(items, passages)
    ):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_edited_copy_detection_matches_brute_force(table):
    rng = random.Random(1)
    words = generate_vocabulary(1)
    items = [generate_text(rng, words, length).split() for length in (15, 30, 40, 60)]
    documents = []
    for doc_id in range(150):
        # Item 0 leaks into a third of the documents, so none of its n-grams is rare in the corpus.
        copy = (
            []
            if doc_id % 3 == 0
            else list(items[0] if doc_id % 3 == 1 else rng.choice(items))
        )
        for _ in range(rng.randrange(len(copy) // 6 + 1)):
            pos = rng.randrange(len(copy))
            copy[pos : pos + rng.randrange(2)] = rng.choices(words, k=rng.randrange(3))
        documents.append(
            rng.choices(words, k=rng.randrange(300))
            + copy
            + rng.choices(words, k=rng.randrange(50))
        )
    scores = [
        (d, i, reference_score(item, text))
        for d, text in enumerate(documents)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, score) for d, i, score in scores if score >= 0.4 * 2 * len(items[i])
    ]
    assert len(expected) == 100

    leaks = find_leaks(
        table(TEXT_SCHEMA, enumerate(map(" ".join, documents))),
        table(ITEM_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert_same_rows(leaks.select("doc_id", "item_id", "score").collect(), expected)


@pytest.mark.parametrize(("repeats", "verbatim"), [(11, 0), (1_000, 0), (1_000, 1)])
def test_detects_edited_copy_regardless_of_frequency(table, repeats, verbatim):
    rng = random.Random(3)
    words = generate_vocabulary(3)
    # A synthetic item and a copy with its eighth word replaced.
    item, filler = words[:15], words[15:]
    edited = [*item[:7], "substitute", *item[8:]]
    rows, expected = [], []
    for doc_id, (copy, score) in enumerate(
        [(edited, 27)] * repeats + [(item, 30)] * verbatim
    ):
        # Half of the documents share one passage at different offsets. The rest each have their own.
        prefix = rng.choices(filler, k=doc_id % 50) + (
            filler[:40] if doc_id % 2 else []
        )
        rows.append((doc_id, " ".join(prefix + copy)))
        expected.append((doc_id, 0, score, score / 30, len(prefix), len(prefix) + 15))
    assert_same_rows(
        find_leaks(
            table(TEXT_SCHEMA, rows), table(ITEM_SCHEMA, [(0, " ".join(item))])
        ).collect(),
        expected,
    )


def test_exact_eight_gram_from_long_item_counts_as_leak(table):
    words = generate_vocabulary(4)
    # The item and excerpts are synthetic. The edited excerpt outscores an exact 8-gram match but contains none.
    item, filler = words[:59], words[59:]
    edited = [*item[40:47], "substitute", *item[48:55]]
    excerpts = [
        item[10:17],
        item[10:18],
        item[10:23],
        item[10:33],
        item[-8:],
        edited,
        edited + item[:8],
    ]
    rows = [
        (doc_id, " ".join(filler[:5] + excerpt))
        for doc_id, excerpt in enumerate(excerpts)
    ]
    leaks = find_leaks(
        table(TEXT_SCHEMA, rows), table(ITEM_SCHEMA, [(0, " ".join(item))])
    )
    assert_same_rows(
        leaks.select("doc_id", "score", "start_word", "end_word").collect(),
        [
            (1, 16, 5, 13),
            (2, 26, 5, 18),
            (3, 46, 5, 28),
            (4, 16, 5, 13),
            (6, 27, 5, 20),
        ],
    )


def test_detects_copies_with_a_quarter_of_words_edited(table):
    rng = random.Random(5)
    words = generate_vocabulary(5)
    items = [rng.choices(words, k=length) for length in (12, 20, 40, 60) * 5]
    copies = []
    for n in range(200):
        copy = list(items[n % len(items)])
        every_fourth = range(3, len(copy), 4)
        random_positions = rng.sample(range(len(copy)), len(copy) // 4)
        for pos in sorted(
            every_fourth if n < len(items) else random_positions, reverse=True
        ):
            copy[pos : pos + 1] = ["substitute"] * (
                1 if n < len(items) else rng.choice([0, 1, 1, 2])
            )
        copies.append([*rng.choices(words, k=rng.randrange(40)), *copy])
    pairs = [(doc_id, doc_id % len(items)) for doc_id in range(len(copies))]
    expected = {
        (d, i, score)
        for d, i in pairs
        if (score := reference_score(items[i], copies[d])) >= 0.8 * len(items[i])
    }
    leaks = find_leaks(
        table(TEXT_SCHEMA, enumerate(map(" ".join, copies))),
        table(ITEM_SCHEMA, enumerate(map(" ".join, items))),
    )
    leaks = set(leaks.select("doc_id", "item_id", "score").collect())
    assert len(expected) == 200 and leaks <= expected and len(leaks) >= 196


def test_common_phrases_do_not_seed_alignment_and_passages_are_sized_per_item(
    table, monkeypatch
):
    rng = random.Random(6)
    words = generate_vocabulary(6)
    phrase = "which of the following is the best answer"
    items = [f"{phrase} {generate_text(rng, words, 8)}" for _ in range(200)] + [
        generate_text(rng, words, 3_000)
    ]
    unrelated = [
        f"{generate_text(rng, generate_vocabulary(7, 50), 100)} {phrase} anyway"
        for _ in range(1_000)
    ]
    captured_pairs = []
    original_copies = decontamination._copies
    monkeypatch.setattr(
        decontamination,
        "_copies",
        lambda pairs, config: captured_pairs.append(pairs)
        or original_copies(pairs, config),
    )
    docs = table(
        TEXT_SCHEMA,
        enumerate([f"{unrelated[0]} {items[7]} {unrelated[1]}", *unrelated]),
    )
    assert find_leaks(docs, table(ITEM_SCHEMA, enumerate(items))).select(
        "doc_id", "item_id"
    ).collect() == [(0, 7)]
    assert [len(pair.words) < 100 for pair in captured_pairs[0].collect()] == [True]


def test_detects_short_items_and_items_without_rare_ngrams(table):
    shared = " ".join(generate_vocabulary(8, 12))
    items = [
        shared,
        *(f"{shared} variant{number}" for number in range(11)),
        "ab cd ef",
        "Paris",
    ]
    docs = table(
        TEXT_SCHEMA, enumerate([f"so {shared}", "then AB, cd ef.", "ab cd", "in Paris"])
    )
    leaks = find_leaks(
        docs, table(ITEM_SCHEMA, enumerate(items)), MatchConfig(least_item_words=2)
    )
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [(0, 0), (1, 12)]


def test_find_leaks_handles_edge_cases(table):
    rng = random.Random(2)
    words = generate_vocabulary(2)
    question = "Which river runs through the old town of Zürich, and where does it end?"
    essay = generate_text(rng, words, 500)
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, question),
        (5, essay),
    ]
    items.append((6, "北京是哪个国家的首都"))
    rows = [
        (
            1,
            f"{generate_text(rng, words, 100_000)} {question.upper().replace(' ', '!! ')}",
        ),
        (2, f"{question} {question}"),
        (2, f"{question} {question}"),
        (3, None),
        (4, ""),
        (5, "too short to tell which river runs through"),
        (None, question),
        (6, " ".join(essay.split()[100:130])),
        (7, "请问北京是哪个国家的首都？"),
    ]
    assert_same_rows(
        find_leaks(
            add_conflicting_columns(table(TEXT_SCHEMA, rows)),
            add_conflicting_columns(table(ITEM_SCHEMA, items)),
        ).collect(),
        [
            (1, 1, 28, 1.0, 100_000, 100_014),
            (2, 1, 28, 1.0, 0, 14),
            (5, 4, 4, 1.0, 0, 2),
            (6, 5, 60, 0.06, 0, 30),
            (7, 6, 20, 1.0, 2, 12),
        ],
    )


def test_empty_inputs_produce_no_leaks(table):
    rows = [(1, "one two three four five")]
    assert find_leaks(table(TEXT_SCHEMA, []), table(ITEM_SCHEMA, rows)).collect() == []
    assert find_leaks(table(TEXT_SCHEMA, rows), table(ITEM_SCHEMA, [])).collect() == []
