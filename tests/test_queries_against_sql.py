"""Parity tests: every job with a reference SQL query must return the same rows as that query."""

from importlib import import_module

import pytest

from tests.odd_rows import write_with_edge_case_rows
from tests.support import assert_same_rows, run_sql

AREAS = ("plays", "teams", "games", "models", "forecasts", "odds", "streams")


def jobs_with_sql():
    for area in AREAS:
        jobs, statements = (
            vars(import_module(f"hashmark.queries.{area}{suffix}"))
            for suffix in ("", "_sql")
        )
        for name, sql in statements.items():
            if name.isupper() and not name.startswith("_") and name.lower() in jobs:
                yield pytest.param(jobs[name.lower()], sql, id=name.lower())


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(medium_dir, tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir, pool, request):
    """Submit the job of each selected test to the pool and return the futures, keyed by job."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
        for job in jobs
    }


@pytest.mark.parametrize(("job", "sql"), list(jobs_with_sql()))
def test_job_matches_reference_sql(results, data_dir, job, sql):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)
