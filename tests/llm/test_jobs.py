"""Tests for the corpus jobs on the shared tables: output schemas, holdout folds and held-out accuracy."""

import zlib

import pandas as pd
import pytest

from tallyforge.llm import jobs
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_token_counts import make_reference_token_counter
from tests.support import auc, get_data_dir


def join_with_inputs(result, scale):
    documents, labels = (
        pd.read_parquet(f"{get_data_dir(scale)}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = result.toPandas().merge(
        documents, on="doc_id", how="outer", validate="1:1", indicator=True
    )
    assert (rows["_merge"] == "both").all()
    return rows.merge(labels, on="doc_id", how="left")


def assert_holdout_fold(rows, fold, num_folds):
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in rows.doc_id
    ]


@pytest.mark.parametrize(
    "job, label, fold, of, threshold, least_auc",
    [
        (jobs.quality_scores, "quality", 1, 3, 0.5, 0.99),
        (jobs.toxicity_scores, "toxic", 2, 4, 0.3, 0.94),
    ],
)
def test_scores_meet_holdout_auc_and_accuracy_targets(
    spark, job, label, fold, of, threshold, least_auc
):
    result = job(spark, get_data_dir("sf0.1"))
    assert result.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = join_with_inputs(result, "sf0.1")
    assert_holdout_fold(rows, fold, of)
    assert (
        rows.score.between(0, 1).all()
        and (rows.predicted == (rows.score >= threshold)).all()
    )
    held_out = rows[rows.held_out & rows[label].notna()]
    assert (
        auc(held_out[label], held_out.score) >= least_auc
        and (held_out.predicted == held_out[label]).mean() >= 0.96
    )


def test_language_predictions_meet_holdout_accuracy_target(spark):
    rows = join_with_inputs(
        jobs.document_languages(spark, get_data_dir("sf0.01")), "sf0.01"
    )
    assert_holdout_fold(rows, 2, 4)
    assert (rows.lang_pred == rows.lang)[
        rows.held_out
    ].mean() >= 0.98 and rows.score.between(0, 1).all()


def test_fingerprints_are_sixteen_hexadecimal_digits(spark):
    rows = join_with_inputs(
        jobs.near_duplicate_groups(spark, get_data_dir("sf0.001")), "sf0.001"
    )
    assert list(rows.fingerprint) == [
        f"{reference_fingerprint(text):016x}" for text in rows.text
    ]


def test_flags_documents_exceeding_context_length(spark):
    rows = join_with_inputs(
        jobs.document_token_counts(spark, get_data_dir("sf0.001")), "sf0.001"
    )
    expected = rows.text.map(make_reference_token_counter(jobs.TOKENIZER_FILE))
    assert (rows.n_tokens == expected).all() and (
        rows.over_limit == (expected > 1024)
    ).all()


def test_similarity_search_returns_top_ten_for_every_fiftieth_document(spark):
    hits = jobs.similar_documents(spark, get_data_dir("sf0.001")).toPandas()
    assert hits.groupby("query_id")["rank"].apply(sorted).to_dict() == dict.fromkeys(
        [0, 50, 100, 150], [*range(1, 11)]
    )
