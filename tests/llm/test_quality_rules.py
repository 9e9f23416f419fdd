"""Tests for line-level cleaning and document filtering against a Python reference. All texts are synthetic."""

import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import jobs
from tallyforge.llm.quality_rules import QualityThresholds, clean_documents
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, get_data_dir

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ARTICLE = generate_text(random.Random(0), generate_vocabulary(0), 120) + "."


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols, failed = sum(char in "#*$%&|<>" for char in text), len(
        words
    ) < 20 or 10 * len(repeated_positions) > 3 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference_on_edge_cases_and_long_texts(table):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\t",
        "ab ",
        "\n",
        "\r\n",
        "é😀\x0b",
        "#<\x0c",
        "a\xa0b ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 10)], k=rng.randint(0, 90)))
        for _ in range(150)
    ]
    long_text = generate_text(rng, generate_vocabulary(1), 150_000)
    texts += [
        None,
        "",
        " \n \n",
        "x " * 8,
        "x " * 9,
        "same\nsame\n same\n\n\n",
        f"{long_text} {long_text[:5_000]}",
    ]
    rows = [*enumerate(texts), (None, ARTICLE), (7, ARTICLE), (7, ARTICLE)]
    result_df = clean_documents(
        add_conflicting_columns(table(TEXT_SCHEMA, rows)).withColumn("lines", F.lit(1))
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *BASE_COLUMNS).collect(), expected)


def test_removed_lines_report_first_violated_rule(table):
    expected_rule_by_line = {
        "Home | News | About us | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "  « Page 2 of 14 »\r": "navigation",
        "1.2K likes": "navigation",
        "https://example.org/a.": "navigation",
        "© 2024 Example. All Rights Reserved.": "boilerplate",
        "Diese Seite verwendet Cookies.": "boilerplate",
        "a heading without a stop": "punctuation",
        "BUY!!! NOW!!! $$$ CHEAP!!! ***.": "punctuation",
        "": None,
        " \t": None,
        "Yes.": None,
        'She asked, "Is it 3.5 or 4?"\r': None,
        "これは文です。": None,
        "Home is where the search for the next one begins.": None,
        f"The privacy policy is long | {ARTICLE}": None,
    }
    actual = clean_documents(
        table(TEXT_SCHEMA, [(1, "\n".join(expected_rule_by_line))])
    ).first()
    assert actual.removed_lines == [
        (line_number, rule)
        for line_number, rule in enumerate(expected_rule_by_line.values(), 1)
        if rule
    ]
    assert actual.clean_text == "\n".join(
        line for line, rule in expected_rule_by_line.items() if not rule
    )
    removed_chars = sum(
        len(line.strip()) for line, rule in expected_rule_by_line.items() if rule
    )
    assert (
        actual.lost_share
        == pytest.approx(
            removed_chars / sum(len(line.strip()) for line in expected_rule_by_line)
        )
        and actual.kept
    )


def test_drops_document_only_above_removed_text_threshold(table):
    rows = [(1, "keeping\nxxx"), (2, "keeping\nxxxx"), (3, "xxx"), (4, None)]
    rules = {"crossed": lambda line: line.startswith("x")}
    thresholds = QualityThresholds(least_words=1, lost_share=0.3)
    result_df = clean_documents(table(TEXT_SCHEMA, rows), rules, thresholds).select(
        "doc_id", "base_failed", "kept", "clean_text"
    )
    expected = [
        (1, False, True, "keeping"),
        (2, False, False, "keeping"),
        (3, False, False, ""),
        (4, True, False, ""),
    ]
    assert sorted(result_df.collect()) == expected
    assert clean_documents(table(TEXT_SCHEMA, [])).collect() == []


def test_job_filters_by_quality_without_python_udfs(spark):
    result_df = jobs.cleaned_documents(spark, get_data_dir("sf0.01"))
    assert result_df.columns[:8] == ["doc_id", *BASE_COLUMNS, "kept"]
    assert [dtype for _, dtype in result_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    plan = physical_plan(result_df.where("kept"))
    assert (
        not re.search("Python|Arrow|Pandas|hashpartitioning", plan)
        and plan.count("xxhash64") == 1
    )
    documents, labels = (
        pd.read_parquet(f"{get_data_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    joined = documents.merge(result_df.toPandas(), on="doc_id", how="left").merge(
        labels, on="doc_id", how="left"
    )
    assert list(joined[BASE_COLUMNS].itertuples(index=False)) == [
        reference_statistics(text) for text in joined.text
    ]
    assert joined[(joined.quality == 1) & ~joined.base_failed].kept.mean() > 0.99
    assert joined[joined.quality == 0].kept.mean() < 0.1
