"""Compare every job that can be expressed in plain SQL with its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tallyhouse import crosscheck
from tallyhouse.cli import discover_jobs
from tallyhouse.models.dimensions import dim_date
from tallyhouse.quality import queries as quality
from tests.support import DuckDbReference, assert_same_rows

JOBS = discover_jobs()
REFERENCE_SQL_BY_JOB = {
    name: result for name in JOBS if (result := crosscheck.get_result_name(name))
}

# Sort order of each report. Nulls sort last unless the first column specifies otherwise.
ROW_ORDER = {
    "dq_trace_to_source": "order_id, arrival_number",
    "dq_subtotal_convention": "subtotal_convention, order_id",
    "dq_issues": "list_position(['error', 'warn', 'info'], severity), check_name, record_key",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the jobs the selected tests need. Jobs run concurrently, as each uses one core on small data."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    runs = []
    for params in selected_params:
        with suppress(pytest.skip.Exception):
            runs.append((params["name"], request.getfixturevalue(params["data"])))
    pool = ThreadPoolExecutor(5)
    yield {
        run: pool.submit(
            lambda job_name, data_dir: JOBS[job_name](spark, data_dir).toArrow(), *run
        )
        for run in runs
    }
    pool.shutdown(cancel_futures=True)


def test_dim_date_matches_reference_sql(spark, empty):
    assert_same_rows(dim_date(spark), DuckDbReference(empty).result("dim_date"))
