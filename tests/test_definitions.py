"""Tests that every job with a SQL definition returns the same result as that definition."""

import pytest

from blotter.definitions import has_sql_definition, load_sql_definition
from blotter.jobs import discover_jobs
from tests.support.compare import assert_same_rows, run_in_duckdb
from tests.support.running import results_of

JOBS_WITH_SQL = [job for job in discover_jobs().values() if has_sql_definition(job)]

SCENARIOS = {
    "town": ("spark", "town"),
    "odd": ("spark", "odd_sources"),
    "odd_strained": ("strained_spark", "odd_sources"),
    "empty": ("spark", "empty_sources"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def run(request):
    session, source_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    ]
    with results_of(dict.fromkeys(selected_jobs), session, source_dir) as futures:
        yield source_dir, futures


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(run, job):
    source_dir, futures = run
    expected_table = run_in_duckdb(load_sql_definition(job), source_dir)
    assert_same_rows(futures[job].result(), expected_table)
