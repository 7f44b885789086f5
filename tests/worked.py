"""Helpers for comparing job output with expected rows written as text tables.

Each table has a header line followed by semicolon-separated rows. A dash represents null.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from tests.tables import make_call


def make_call_rows(requests: dict, service: str = "main") -> list[dict]:
    return [
        make_call(request_id, *request, service=service)
        for request_id, request in requests.items()
    ] * 2


def parse_header(table: str) -> list[str]:
    return table.partition("\n")[0].split()


def assert_rows(actual_rows: list[tuple], expected_table: str) -> None:
    formatted_rows = [
        ["-" if value is None else str(value) for value in row] for row in actual_rows
    ]
    assert sorted(formatted_rows) == sorted(
        row.split() for row in expected_table.partition("\n")[2].split(";")
    )


def run_selected_jobs(
    request, run_job: Callable[[str], list]
) -> Iterator[dict[str, Future]]:
    """Run the jobs for the module's selected tests and yield futures keyed by job name.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=4) as pool:
        job_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
        yield {job_name: pool.submit(run_job, job_name) for job_name in job_names}
