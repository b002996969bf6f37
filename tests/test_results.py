"""Tests that each job with a reference SQL query returns the same rows as that query.

A single job leaves most cores idle on tables this small, so the jobs for each dataset run
concurrently and each test checks the result of its own job.
"""

import re
from concurrent.futures import Future

import pytest

from phraseshelf.cli import Job, get_all_jobs
from phraseshelf.specs import get_query_sql
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.conftest import MANY_TASKS_CONF
from tests.together import run_jobs_concurrently

parametrize_all_jobs = pytest.mark.parametrize(
    "job", get_all_jobs().values(), ids=get_all_jobs()
)
parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [job for job in get_all_jobs().values() if get_query_sql(job)]
)


def run_selected_jobs(request, session, data_dir) -> dict[Job, Future]:
    """Run jobs for the selected tests using the fixture; return (DataFrame, Arrow table) futures."""

    def run_job(job):
        df = job(session, data_dir)
        return df, df.toArrow()

    return run_jobs_concurrently(request, run_job)


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    session = spark.newSession()
    for key, value in {
        **MANY_TASKS_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(key, value)
    return run_selected_jobs(request, session, awkward_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@parametrize_sql_jobs
def test_matches_sql_on_sample_tables(job, on_samples, sample_dir):
    df, rows = on_samples[job].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    assert_same_rows(rows, run_sql(get_query_sql(job), sample_dir))


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_many_tasks_and_non_utc_time_zone(
    job, on_awkward_rows, awkward_dir
):
    _, rows = on_awkward_rows[job].result()
    assert_same_rows(rows, run_sql(get_query_sql(job), awkward_dir))


@parametrize_all_jobs
def test_returns_no_rows_on_empty_tables(job, on_nothing):
    _, rows = on_nothing[job].result()
    assert len(rows) == 0
