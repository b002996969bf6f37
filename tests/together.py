"""Run a test scenario for multiple jobs concurrently, since one job leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from phraseshelf.cli import Job

MAX_CONCURRENT_JOBS = 5


def run_jobs_concurrently(
    request, scenario: Callable[[Job], object]
) -> dict[Job, Future]:
    """Run `scenario` for the `job` of each selected test that uses the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    selected_jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {job: pool.submit(scenario, job) for job in selected_jobs}
