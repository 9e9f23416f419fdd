"""Tests for salted joins, dictionary encoding, hierarchy traversal and user-supplied SQL."""

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from tallyforge.operators.dictionary import build_dictionary, encode_slots
from tallyforge.operators.hierarchy import walk_hierarchy
from tallyforge.operators.joins import fits_broadcast, salted_join, with_group_mean
from tallyforge.operators.select_text import run_select
from tests.support import assert_same_rows


@pytest.fixture
def facts(table):
    return table(
        "id long, key string",
        [(n, "hot" if n % 10 else [None, "rare", "odd"][n % 3]) for n in range(1000)],
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(table, facts, how):
    lookup_df = table(
        "key string, note int",
        [("hot", 1), ("hot", 2), ("rare", 3), ("unused", 4), (None, 5)],
    )
    joined_df = salted_join(facts, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df.collect(), facts.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(table, facts):
    joined_df = salted_join(
        facts, table("key string, note int", [("hot", 1)]), ["key"], ["id"], "inner"
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 450
    )


def test_group_mean_is_null_for_null_key(facts):
    means_df = (
        with_group_mean(facts, ["key"], "id", "mean", ["id"])
        .select("key", "mean")
        .distinct()
    )
    assert_same_rows(
        means_df.collect(),
        [*facts.dropna().groupBy("key").avg("id").collect(), (None, None)],
    )


def test_fits_broadcast_uses_session_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert fits_broadcast(session.range(10)) and not fits_broadcast(session.range(1000))


@pytest.mark.parametrize("inline_entries", [0, 10])
def test_inline_and_join_dictionary_encodings_match(table, inline_entries):
    dictionary = build_dictionary(
        table("word string", [("b",), ("B",), ("a",), (None,)]), "word", first_code=1
    )
    df = table(
        "id int, s1 string, s2 string",
        [(1, "b", "B"), (2, None, "a"), (3, "new", None)],
    )
    encoded_df = encode_slots(
        df, "id", ["s1", "s2"], dictionary, "word", inline_entries
    )
    assert dict(encoded_df.collect()) == {1: [3, 1], 2: [0, 2], 3: [0, 0]}


def test_walk_hierarchy_handles_deep_chains_high_fanout_and_cycles(table):
    chain = [(0, None), *((node, node - 1) for node in range(1, 38))]
    star = [(100, 999), *((node, 100) for node in range(101, 160))]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    expected = [
        *((node, 0, node, 37 - node, False) for node, _ in chain),
        (100, 100, 0, 59, False),
        *((node, 100, 1, 0, False) for node, _ in star[1:]),
        *((node, None, None, None, True) for node, _ in cycles),
    ]
    assert_same_rows(
        walk_hierarchy(
            table("n long, up long", chain + star + cycles), "n", "up"
        ).collect(),
        expected,
    )


def test_walk_hierarchy_scales_to_thousands_of_levels(spark):
    hierarchy_df = walk_hierarchy(
        spark.range(10_000).selectExpr("id", "id - 1 AS up"), "id", "up"
    )
    assert (
        hierarchy_df.filter(
            "root = 0 AND depth = id AND descendants = 9999 - id"
        ).count()
        == 10_000
    )


def test_run_select_binds_named_tables_and_parameters(table):
    tables = {
        "staff": table("id int", [(1,), (2,), (3,)]),
        "bosses": table("id int", [(1,), (None,)]),
    }
    cte = "WITH rest AS (SELECT * FROM staff s WHERE NOT EXISTS (SELECT 1 FROM bosses b WHERE b.id = s.id)) "
    assert run_select(
        f"{cte} SELECT id, '{{x}}' FROM rest WHERE id > :n;", tables, {"n": 2}
    ).collect() == [(3, "{x}")]
    assert (
        run_select(
            "SELECT * FROM staff WHERE id NOT IN (SELECT id FROM bosses)", tables
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "text", ["DROP TABLE staff", "INSERT INTO staff VALUES (4)", "SELECT 1; SELECT 2"]
)
def test_run_select_rejects_ddl_dml_and_multiple_statements(table, text):
    with pytest.raises(ParseException):
        run_select(text, {"staff": table("id int", [(1,)])})
