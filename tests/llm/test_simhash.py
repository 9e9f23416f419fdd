"""Tests for SimHash fingerprints, near-duplicate edges and connected components against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyforge.llm.components import (
    ROWS_PER_TASK,
    connected_components,
    estimate_task_count,
)
from tallyforge.llm.simhash import simhash_groups
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    find_connected_components,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_fingerprint(text, shingle_words=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(rows, max_distance):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    ]
    component_ids = find_connected_components(dict(fingerprints), edges)
    return [
        (doc_id, fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in fingerprints
    ]


def collect_unsigned_fingerprints(groups_df):
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups_df.collect()
    ]


@pytest.mark.parametrize("max_distance, bucket_limit", [(3, 512), (3, 12), (5, 512)])
def test_groups_match_brute_force_regardless_of_bucket_splitting(
    table, max_distance, bucket_limit
):
    rng = random.Random(1)
    words = generate_vocabulary(1)
    originals = [generate_text(rng, words, 400).split() for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(-50, 10_000), 300):
        near_duplicate = list(originals[0] if doc_id % 2 else rng.choice(originals))
        for _ in range(rng.randrange(4)):
            near_duplicate[rng.randrange(len(near_duplicate))] = rng.choice(words)
        rows.append((doc_id, " ".join(near_duplicate)))
    expected = brute_force_components(rows, max_distance)
    assert 12 <= len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        collect_unsigned_fingerprints(
            simhash_groups(table(TEXT_SCHEMA, rows), 3, max_distance, bucket_limit)
        ),
        expected,
    )


def test_handles_edge_case_rows(table):
    long_text = generate_text(random.Random(2), generate_vocabulary(2), 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "oNE  two"),
        (6, "one\ntwo"),
        (6, "one\ntwo"),
        (7, "École\xa0de x\x1fy z"),
        (8, "école\xa0de x\x1fy z"),
        (9, "a b c d"),
        (9, "another text under the same id"),
        (10, "another text under the same id"),
        (11, long_text),
        (None, "no id"),
    ]
    assert_same_rows(
        collect_unsigned_fingerprints(
            simhash_groups(add_conflicting_columns(table(TEXT_SCHEMA, rows)))
        ),
        brute_force_components(rows, 3),
    )


def test_empty_input_returns_no_groups(table):
    assert simhash_groups(table(TEXT_SCHEMA, [])).collect() == []


def test_task_count_starts_at_default_parallelism_and_scales_with_rows(spark):
    assert (
        estimate_task_count(spark.range(0))
        == estimate_task_count(spark.range(1_000))
        == spark.sparkContext.defaultParallelism
    )
    assert estimate_task_count(spark.range(1_000), copies=ROWS_PER_TASK) == 1_000


def test_connected_components_handles_long_chains_and_large_stars(table):
    rng = random.Random(3)
    chain = rng.sample(range(1_000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 5_000) for leaf in range(2_000, 2_500)),
        (7_000, 7_000),
    ]
    rng.shuffle(edges)
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        table("node long, root long", edges).repartition(6)
    )
    assert_same_rows(
        result_df.collect(),
        [(node, root) for node, root in component_ids.items() if node != root],
    )
