"""Tests for the corpus pipeline: each stage on edge-case rows, and the full pipeline end to end."""

import random

import pandas as pd
import pytest

import corpus_pipeline
from tallyforge.llm import stages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir

LONG_TEXT = generate_text(random.Random(0), generate_vocabulary(0), 60_000) + "."


def document(doc_id, text, lang="en", source="src0"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_id_only_document(doc_id):
    return document(doc_id, None, None, None)


@pytest.fixture
def apply(wide_spark, table):
    return lambda stage, rows: stage(
        wide_spark,
        add_conflicting_columns(table(DOCUMENT_SCHEMA, rows)),
        get_data_dir("sf0.001"),
    )


def test_quality_stage_drops_low_quality_documents(apply):
    high_quality_rows = [
        document(1, LONG_TEXT, None, None),
        document(None, LONG_TEXT[:900]),
        *[document(2, LONG_TEXT[:500])] * 2,
    ]
    rows = [
        *high_quality_rows,
        document(3, "BUY!! NOW!! CHEAP!! " * 40),
        document(4, None),
        document(5, ""),
    ]
    actual = apply(stages.drop_low_quality, rows).collect()
    assert_same_rows([row for row in actual if row.text], high_quality_rows)
    assert len(actual) - len(high_quality_rows) in (0, 2)


def test_line_dedup_stage_rewrites_text_and_drops_emptied_documents(apply):
    footer = "Follow us for more stories like this one."
    unchanged_rows = [
        document(1, f"{LONG_TEXT}\n{footer}"),
        document(None, "no id"),
        make_id_only_document(4),
        document(5, ""),
    ]
    rows = [
        *unchanged_rows,
        *[document(2, f"{footer[:-1]}!\nown line")] * 2,
        document(3, f"{footer}\n"),
    ]
    assert_same_rows(
        apply(stages.drop_repeated_lines, rows).collect(),
        [*unchanged_rows, *[document(2, "own line")] * 2],
    )


def test_near_duplicate_stage_keeps_one_row_per_group(apply):
    expected = [
        document(1, LONG_TEXT),
        make_id_only_document(3),
        document(5, "a b c"),
        document(None, "a b c"),
    ]
    rows = [
        *expected,
        document(2, f"{LONG_TEXT} more"),
        document(4, ""),
        document(5, "a b c"),
        document(6, "A  b c"),
    ]
    assert_same_rows(apply(stages.drop_near_duplicates, rows).collect(), expected)


def test_decontamination_stage_drops_benchmark_leaks(apply):
    benchmark_text = pd.read_parquet(
        f"{get_data_dir('sf0.001')}/benchmark.parquet"
    ).text[0]
    expected = [
        document(1, LONG_TEXT),
        make_id_only_document(2),
        document(3, ""),
        document(3, ""),
        document(None, "x"),
    ]
    rows = [*expected, *[document(4, f"{LONG_TEXT} {benchmark_text}")] * 2]
    assert_same_rows(apply(stages.drop_benchmark_leaks, rows).collect(), expected)


def test_detects_partial_benchmark_leak_after_line_dedup(wide_spark, table, folder):
    rng = random.Random(1)
    words = generate_vocabulary(1)
    # The three-line benchmark item and the documents that quote it are synthetic.
    first_line, middle_line, last_line = (
        generate_text(rng, words, length) for length in (9, 40, 9)
    )
    benchmark_text = f"{first_line}\n{middle_line}\n{last_line}"
    table("item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    clean_doc = document(0, generate_text(rng, words, 60))
    rows = [
        clean_doc,
        *(
            document(
                doc_id,
                f"{generate_text(rng, words, 20)} {benchmark_text} {generate_text(rng, words, 20)}",
            )
            for doc_id in (1, 2, 3)
        ),
    ]
    deduplicated = stages.drop_repeated_lines(
        wide_spark, table(DOCUMENT_SCHEMA, rows), folder
    ).collect()
    assert (
        sum(
            first_line in row.text and middle_line not in row.text
            for row in deduplicated
        )
        == 2
    )
    assert_same_rows(
        stages.drop_benchmark_leaks(
            wide_spark, table(DOCUMENT_SCHEMA, deduplicated), folder
        ).collect(),
        [clean_doc],
    )


def test_mixing_stage_upsamples_scarce_documents_and_truncates_last(apply):
    scarce_doc = document(2, "rare  words", None, "src1")
    rows = [
        document(1, LONG_TEXT, source=None),
        scarce_doc,
        scarce_doc,
        make_id_only_document(3),
        document(4, ""),
        document(None, "x"),
    ]
    truncated_doc = document(1, " ".join(LONG_TEXT.split()[:-2]), source=None)
    assert_same_rows(
        apply(stages.mix_to_weights, rows).collect(),
        [
            (*truncated_doc, "web", 0, 0, 59_998),
            (*scarce_doc, "manuals", 0, 0, 2),
            (*scarce_doc, "manuals", 1, 2, 2),
        ],
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(apply, stage):
    result_df = apply(stage, [])
    assert (
        result_df.collect() == []
        and tuple(result_df.columns[:5]) == stages.DOCUMENT_COLUMNS
    )


def test_pipeline_removes_low_quality_documents_duplicates_and_leaks(spark):
    data_dir = get_data_dir("sf0.01")
    mixed = corpus_pipeline.run(spark, data_dir).toPandas()
    labels, benchmark = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("labels", "benchmark")
    )
    first_epoch = mixed[mixed.epoch == 0]
    assert (
        len(first_epoch) > 500
        and first_epoch.doc_id.is_unique
        and set(mixed.epoch) == {0, 1}
    )
    assert first_epoch.doc_id.isin(labels[labels.quality == 0].doc_id).sum() <= 2
    lines = first_epoch.text.str.split("\n").explode()
    assert lines[lines.str.len() > 40].is_unique
    assert not any(
        first_epoch.text.str.contains(benchmark_text, regex=False).any()
        for benchmark_text in benchmark.text
    )
    assert (mixed.tokens_taken == mixed.text.str.split().str.len()).all()
    domain_shares = (
        mixed.groupby("domain").tokens_taken.sum() / mixed.tokens_taken.sum()
    )
    assert domain_shares.to_dict() == pytest.approx(
        {"web": 0.4, "books": 0.2, "news": 0.2, "manuals": 0.2}, abs=0.04
    )
