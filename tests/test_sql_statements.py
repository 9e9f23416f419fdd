"""Test that every job with a reference SQL query matches DuckDB's result for that query."""

from functools import partial

import pytest

from tallyforge import catalog
from tests.rough_tables import write_dirty_copy
from tests.support import (
    assert_matches_sql,
    get_selected_param_values,
    run_concurrently,
    get_data_dir,
)

JOBS = {
    name: job
    for name, job in catalog.get_jobs().items()
    if catalog.get_reference_sql(job)
}


def compare(name, session, data_dir):
    assert_matches_sql(
        JOBS[name](session, data_dir), catalog.get_reference_sql(JOBS[name]), data_dir
    )


@pytest.fixture(scope="module")
def plain_comparisons(request, spark):
    data_dir = get_data_dir("sf0.01")
    yield from run_concurrently(
        {
            name: partial(compare, name, spark, data_dir)
            for name in get_selected_param_values(request)
        }
    )


@pytest.fixture(scope="module")
def rough_comparisons(request, wide_spark, tmp_path_factory):
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(get_data_dir("sf0.001"), dirty_dir)
    yield from run_concurrently(
        {
            name: partial(compare, name, wide_spark, str(dirty_dir))
            for name in get_selected_param_values(request)
        }
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_source_tables(name, plain_comparisons):
    plain_comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_skewed_tables_without_broadcast_joins(
    name, rough_comparisons
):
    rough_comparisons[name].result()
