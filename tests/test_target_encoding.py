"""Tests for out-of-fold target encoding, against a reference implementation and within a recipe."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from tallyforge.operators.target_encoding import TargetStatistics
from tallyforge.plans.payments.fraud_features import (
    RATE_COLUMNS,
    fraud_target_encoding,
    add_target_encodings,
)
from tallyforge.sources.tables import read_table
from tests.support import assert_same_rows, get_data_dir

ROW_SCHEMA = "id long, value string, label int, fold int"


def reference_target_encodings(rows, smoothing):
    rows_by_value = defaultdict(list)
    for row in rows:
        rows_by_value[row[1]].append(row)

    def get_oof_labels(candidate_rows, excluded_fold):
        return [
            label
            for _, _, label, fold in candidate_rows
            if label is not None and fold != excluded_fold
        ]

    priors = {
        fold: sum(get_oof_labels(rows, fold)) / len(get_oof_labels(rows, fold))
        for fold in (None, *range(5))
    }
    for row_id, value, _, fold in rows:
        labels = get_oof_labels(rows_by_value[value], fold)
        yield row_id, (sum(labels) + smoothing * priors[fold]) / (
            len(labels) + smoothing
        )


def test_high_cardinality_encoding_matches_reference_after_reload(
    wide_spark, table, folder
):
    rng = random.Random(0)
    values = [
        *(str(rng.randrange(15_000)) for _ in range(25_000)),
        *[None, "", " ", "=", "null"] * 150,
    ]
    labels = [rng.choice([0, 0, 1, None]) for _ in values]
    rows = [
        (i, value, label, None if label is None else i % 5)
        for i, (value, label) in enumerate(zip(values, labels))
    ]
    with pytest.raises(FileNotFoundError, match="No target encoding"):
        TargetStatistics.load(wide_spark, folder)
    for train_rows in (rows[:3], rows):
        TargetStatistics.fit(
            table(ROW_SCHEMA, train_rows), ["value"], "label", "fold"
        ).save(folder)
    statistics = TargetStatistics.load(wide_spark, folder)
    encoded_df = statistics.encode(
        table(ROW_SCHEMA, rows), {"value": "rate"}, "fold", smoothing=3
    )
    assert statistics.values.count() > 10_000
    assert_same_rows(
        encoded_df.select("id", "rate").collect(), reference_target_encodings(rows, 3)
    )


def test_encoding_is_null_without_out_of_fold_labels(table):
    df = table(
        ROW_SCHEMA, [(1, "a", 1, 2), (2, "a", None, None), (3, "unseen", None, None)]
    )
    encoded_df = TargetStatistics.fit(df, ["value"], "label", "fold").encode(
        df, {"value": "value"}, "fold", 0
    )
    assert sorted(encoded_df.select("id", "value").collect()) == [
        (1, None),
        (2, 1.0),
        (3, 1.0),
    ]


def test_new_payments_are_encoded_like_unlabelled_payments(spark, folder):
    expected_df = (
        fraud_target_encoding(spark, get_data_dir("sf0.001"), folder)
        .filter("fold IS NULL")
        .drop("fold")
    )
    unlabelled_df = (
        read_table(spark, get_data_dir("sf0.001"), "card_payments")
        .filter("is_fraud IS NULL")
        .drop("is_fraud")
    )
    encoded_df = add_target_encodings(unlabelled_df.distinct(), folder).select(
        "payment_id", *RATE_COLUMNS.values()
    )
    assert_same_rows(encoded_df.collect(), expected_df.collect())
