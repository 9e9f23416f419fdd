"""Tests for sampling, train/test splits and approximate percentiles."""

import numpy as np
import pandas as pd
import pytest

from tallyforge.operators.sampling import sample, split, split_by_time
from tallyforge.plans.payments.amounts import amount_quantiles_approx, repeatable_sample
from tests.support import assert_same_rows, get_data_dir


def test_split_has_exact_sizes_regardless_of_row_order(table):
    sizes = {"big": 503, "pair": 2, "single": 1, "three": 3, None: 10}
    rows = [
        (row_id, group)
        for row_id, group in enumerate(
            group for group, size in sizes.items() for _ in range(size)
        )
    ]
    forward_df, reversed_df = (
        split(table("id long, g string", data), ["id"], ["g"])
        for data in (rows, rows[::-1])
    )
    assert_same_rows(forward_df.collect(), reversed_df.collect())
    assert dict(forward_df.where("is_test").groupBy("g").count().collect()) == {
        "big": 101,
        "three": 1,
        None: 2,
    }


def test_different_seeds_select_different_rows(wide_spark):
    first, second = (
        set(split(wide_spark.range(500), ["id"], seed=seed).where("is_test").collect())
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 100 and len(first & second) < 50


def test_split_by_time_holds_out_latest_rows(wide_spark):
    assert sorted(
        row.id
        for row in split_by_time(wide_spark.range(10), ["id"])
        .where("is_test")
        .collect()
    ) == [8, 9]


def test_sample_reaches_requested_size_despite_duplicates(table):
    distinct_rows = [(row_id,) for row_id in range(300)]
    sample_df = sample(table("id long", distinct_rows + [(0,)] * 5000), ["id"], 100)
    assert_same_rows(
        sample_df.collect(),
        sample(table("id long", distinct_rows), ["id"], 100).collect(),
    )
    assert sorted(row.position for row in sample_df.collect()) == list(range(1, 101))
    assert sample(table("id long", distinct_rows), ["id"], 1000).count() == 300


@pytest.fixture(scope="module")
def payments():
    return pd.read_parquet(
        f"{get_data_dir('sf0.1')}/card_payments.parquet"
    ).drop_duplicates("payment_id")


def test_payment_sample_is_representative(spark, payments):
    sample_pdf = repeatable_sample(spark, get_data_dir("sf0.1")).toPandas()
    assert (
        sorted(sample_pdf.position) == list(range(1, 30_001))
        and sample_pdf.payment_id.is_unique
    )
    sample_shares, population_shares = (
        pdf.category.value_counts(normalize=True) for pdf in (sample_pdf, payments)
    )
    assert sample_shares.sub(population_shares, fill_value=0).abs().max() < 0.02
    assert abs(sample_pdf.position.corr(sample_pdf.payment_id.rank())) < 0.05


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, payments):
    valid_pdf = payments[np.isfinite(payments.amount)].fillna({"category": "others"})
    quantiles = amount_quantiles_approx(spark, get_data_dir("sf0.1")).collect()
    assert len(quantiles) == 5 * valid_pdf.category.nunique()
    for category, percentile, count, amount in quantiles:
        amounts = np.sort(valid_pdf.amount[valid_pdf.category == category])
        assert count == len(amounts)
        assert (
            np.abs(
                np.flatnonzero(amounts == amount) + 1 - count * percentile / 100
            ).min()
            <= 0.001 * count + 1
        )
