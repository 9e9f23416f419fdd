"""Tests for physical plan properties that determine whether a job scales to large inputs."""

import re
from types import SimpleNamespace

import pytest

from tallyforge import catalog
from tallyforge.workspace import resolve_output_dir, ensure_shared_dir
from tests.support import get_data_dir


@pytest.fixture
def plan_of(wide_spark, capsys):
    def explain(job_name):
        catalog.get_jobs()[job_name](wide_spark, get_data_dir("sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "account_transforms",
        "balance_ranks_and_bins",
        "fraud_target_encoding",
        "paper_feed_load",
        "paper_ranking",
        "top_earners",
        "ticket_search_tfidf",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    plan_of, stored_plans, name
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        "".join([plan_of(name), *stored_plans]),
    )


def test_staff_report_does_not_broadcast_subqueries(plan_of):
    assert "Broadcast" not in plan_of("staff_sql_report")


def test_output_dir_defaults_to_shared_dir(spark):
    assert resolve_output_dir(spark, "job").startswith(
        f"{ensure_shared_dir(spark)}/job-"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
