"""Tests that every job with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.cli import get_jobs
from holdfast.jobs.statements import list_sql_jobs
from tests.rough import write_dirty_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_reference_sql,
    collect_records,
)


@pytest.fixture(scope="module")
def rough_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, settings, rough_data):
    """Return a completed future per selected job, run with large-input plans and a fractional-offset time zone."""

    def run_job(name):
        return collect_records(get_jobs()[name](spark, rough_data))

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with settings(
        LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(results, rough_data, name):
    expected = run_reference_sql(name, rough_data)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        [],
        [{"a": 1, "b": 0.5001}],
        [{"a": 2, "b": 0.5}],
        [{"a": 1, "b": None}],
        [{"a": 1, "c": 0.5}],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 0.5}], other)
