"""Tests for banded edit distance, the edit-distance join and line deduplication against brute-force references."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyforge.llm.edit_distance import banded_edit_distance
from tallyforge.llm.edit_join import edit_candidates, edit_join
from tallyforge.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan


def apply_random_edits(rng, text, num_edits, letters):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(letters)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def reference_near_duplicate_pairs(lines, max_edits):
    """Return all pairs of ASCII lines within ``max_edits``, using DuckDB's Levenshtein distance."""
    connection = duckdb.connect()
    connection.register(
        "lines", pa.table({"id": list(range(len(lines))), "line": lines})
    )
    query = """
        SELECT a.id, b.id, levenshtein(a.line, b.line) AS distance FROM lines a, lines b
        WHERE (length(a.line), a.id) < (length(b.line), b.id) AND distance <= ?"""
    return connection.execute(query, [max_edits]).fetchall()


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein_within_limit(table, limit):
    rng, letters = random.Random(limit), "abé𝄞"
    texts = ["".join(rng.choices(letters, k=rng.randrange(90))) for _ in range(1_500)]
    pairs = [
        sorted(
            [
                text,
                apply_random_edits(rng, text, rng.randrange(2 * limit + 3), letters),
            ],
            key=len,
        )
        for text in texts
    ]
    distances_df = table("shorter string, longer string", pairs).select(
        banded_edit_distance(F.col("shorter"), F.col("longer"), limit),
        F.levenshtein("shorter", "longer"),
    )
    banded_distances, full_distances = zip(*distances_df.collect())
    assert list(banded_distances) == [
        distance if distance <= limit else None for distance in full_distances
    ]


@pytest.mark.parametrize(
    "max_edits, bucket_limit", [(1, 1_000), (2, 1_000), (2, 3), (3, 1_000)]
)
def test_edit_join_returns_each_near_duplicate_pair_once(
    table, max_edits, bucket_limit
):
    rng, letters = random.Random(4), "abcq "
    originals = [
        "".join(rng.choices(letters, k=length)) for length in (9, 10, 12, 25, 26, 70)
    ] + ["a" * 20]
    lines = {
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5), letters)
        for _ in range(500)
    }
    lines = sorted(line for line in lines if len(line) > max_edits)
    result = edit_join(
        table("line_id long, line string", enumerate(lines)), max_edits, bucket_limit
    )
    assert_same_rows(result.collect(), reference_near_duplicate_pairs(lines, max_edits))


def generate_tracking_notices(rng, count, digits):
    """Generate lines from a single template, each with a distinct synthetic tracking number."""
    numbers = rng.sample(range(10**digits), count)
    return [
        f"Your parcel is on its way and its tracking number is {number:0{digits}}"
        for number in numbers
    ]


@pytest.mark.parametrize("count", [2_000, 4_000])
def test_templated_lines_produce_few_candidate_pairs(table, count):
    lines = table(
        "line_id long, line string",
        enumerate(generate_tracking_notices(random.Random(7), count, 12)),
    )
    assert edit_candidates(lines, 2).count() < count / 5


def test_splitting_oversized_buckets_preserves_all_pairs(table, stored_plans):
    rng = random.Random(8)
    lines = generate_tracking_notices(rng, 500, 6)
    lines = sorted(
        {
            *lines,
            *(
                apply_random_edits(rng, line, rng.randint(1, 3), "0123 a")
                for line in lines[:300]
            ),
        }
    )
    result = edit_join(
        table("line_id long, line string", enumerate(lines)), 2, bucket_limit=8
    )
    assert_same_rows(result.collect(), reference_near_duplicate_pairs(lines, 2))
    plans = "".join([*stored_plans, physical_plan(result)])
    assert "entropy" in plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", plans
    )


def test_dedup_lines_matches_brute_force_without_python_udfs(table, stored_plans):
    rng = random.Random(5)
    words = generate_vocabulary(5)
    common_lines = [generate_text(rng, words, length) for length in (1, 2, 6, 8, 30)]

    def make_line():
        is_copy = rng.random() < 0.6
        return (
            apply_random_edits(rng, rng.choice(common_lines), rng.randrange(4), "xyz")
            if is_copy
            else generate_text(rng, words, 7)
        )

    documents = [[make_line() for _ in range(rng.randint(1, 6))] for _ in range(120)]
    distinct_lines = list(
        dict.fromkeys(line for document in documents for line in document)
    )
    near_duplicates = [
        (a, b)
        for a, b, _ in reference_near_duplicate_pairs(distinct_lines, 2)
        if len(distinct_lines[a]) >= 20
    ]
    lines_to_drop = {distinct_lines[max(pair)] for pair in near_duplicates}
    expected = []
    for doc_id, document in enumerate(documents):
        retained_lines = []
        for text in document:
            retained_lines += (
                [text] if text not in lines_to_drop or not text.strip() else []
            )
            lines_to_drop.add(text)
        expected.append(
            (doc_id, "\n".join(retained_lines), len(document) - len(retained_lines))
        )

    result = dedup_lines(table(TEXT_SCHEMA, enumerate(map("\n".join, documents))))
    assert_same_rows(
        result.select(
            "doc_id", "text", F.expr("n_exact_removed + n_near_removed")
        ).collect(),
        expected,
    )
    assert result.agg(F.sum("n_links")).first()[0] == 2 * len(near_duplicates)
    plans = [*stored_plans, physical_plan(result)]
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_dedup_lines_handles_edge_cases(table):
    notice = "All rights are reserved, müde Straße."
    long_line = generate_text(random.Random(6), generate_vocabulary(6), 20_000)
    rows = [
        (None, "first of all"),
        (1, f"{notice}\n\nshort\n \n{notice}"),
        (2, f"shirt\n\n{notice.replace('ü', 'ue')}\nshort\nfirst of all"),
        (3, None),
        (4, ""),
        (5, notice),
        (6, "repeated row"),
        (6, "repeated row"),
        (7, long_line),
        (8, f"!{long_line}?\nrest"),
    ]
    assert_same_rows(
        dedup_lines(add_conflicting_columns(table(TEXT_SCHEMA, rows))).collect(),
        [
            (None, "first of all", 1, 0, 0, 0),
            (1, f"{notice}\n\nshort\n ", 5, 1, 0, 1),
            (2, "shirt\n", 5, 2, 1, 1),
            (3, None, 0, 0, 0, 0),
            (4, "", 1, 0, 0, 0),
            (5, "", 1, 1, 0, 0),
            (6, "repeated row", 1, 0, 0, 0),
            (6, "repeated row", 1, 0, 0, 0),
            (7, long_line, 1, 0, 0, 1),
            (8, "rest", 2, 0, 1, 1),
        ],
    )


def test_dedup_lines_handles_empty_input(table):
    assert dedup_lines(table(TEXT_SCHEMA, [])).collect() == []
