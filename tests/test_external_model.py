"""Tests for batch scoring with an externally trained model."""

import math
import uuid
from pathlib import Path

import numpy as np
import pytest

from tallyforge.operators.external_model import ExternalModel, save_model
from tallyforge.operators.schema import MissingColumnsError
from tallyforge.plans.payments.fraud_features import external_model_scoring
from tallyforge.sources.store import read_published
from tests.support import get_data_dir


def test_scoring_errors_are_isolated_per_row(spark, table, folder):
    def predict_ratio(features):
        if (features[:, 1] == 0).any():
            raise ZeroDivisionError("no whole")
        return features[:, 0] / features[:, 1]

    save_model(spark, f"{folder}/model", predict_ratio, ["part", "whole"])
    rows = [
        ("4", 1.0),
        ("4", 2.0),
        ("0", 1.0),
        ("4", 9.0),
        ("four", 1.0),
        ("4", math.inf),
        (None, 1.0),
        ("8", 0.0),
    ]
    df = table(
        "id long, Whole string, part double",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    ).coalesce(1)
    scored_df = ExternalModel.load(spark, f"{folder}/model").score(df)
    assert [row[3:] for row in sorted(scored_df.collect())] == [
        ("scored", 0.25, 0, None),
        ("scored", 0.5, 1, None),
        ("failed", None, None, "ZeroDivisionError: no whole"),
        ("failed", None, None, "ValueError: The model's answer is not a probability"),
        *[("invalid", None, None, None)] * 3,
        ("scored", 0.0, 0, None),
    ]
    assert [row.status for row in scored_df.filter("id = 4").collect()] == ["invalid"]


def test_loads_model_once_per_task_and_scores_in_batches(spark, tmp_path):
    load_marker_dir = tmp_path / "loads"
    load_marker_dir.mkdir()

    class Classifier:
        def __reduce__(self):
            return Classifier, (), {"folder": str(load_marker_dir)}

        def __setstate__(self, state):
            Path(state["folder"], uuid.uuid4().hex).touch()

        def predict_proba(self, features):
            return np.tile([0, len(features) / 10_000], (len(features), 1))

    save_model(spark, f"{tmp_path}/model", Classifier(), ["id"])
    model = ExternalModel.load(spark, f"{tmp_path}/model")
    scored_df = model.score(spark.range(60_000, numPartitions=2), rows_per_call=2_500)
    assert scored_df.filter("status = 'scored'").groupBy(
        "probability"
    ).count().collect() == [(0.25, 60_000)]
    assert len(list(load_marker_dir.iterdir())) == 1 + 2


def test_scoring_job_validates_model_and_publishes_all_payments(spark, folder):
    data_dir = get_data_dir("sf0.001")
    with pytest.raises(FileNotFoundError, match="no model file"):
        external_model_scoring(spark, data_dir, folder, f"{folder}/absent")
    save_model(spark, f"{folder}/needy", lambda features: features[:, 0], ["v7"])
    with pytest.raises(MissingColumnsError, match="v7"):
        external_model_scoring(spark, data_dir, folder, f"{folder}/needy")
    save_model(
        spark, f"{folder}/parity", lambda features: features[:, 0] % 2, ["payment_id"]
    )
    result = external_model_scoring(
        spark, data_dir, folder, f"{folder}/parity"
    ).collect()
    assert all(row.predicted == row.payment_id % 2 for row in result)
    published_df = read_published(spark, folder, "scored")
    assert published_df.count() == len(result) > 0 and {
        "flight",
        "amount",
        "status",
    } < set(published_df.columns)
