"""Check jobs against their reference SQL, where available, on source, edge-case, multi-file and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorewatch.jobs import JOBS
from scorewatch.sql_checks import load_check_statements
from tests.support import assert_same_rows, expected_rows, collect_rows

CHECKED_JOBS = list(load_check_statements())
CASES = [
    *(("small_dir", name) for name in CHECKED_JOBS),
    *(("odd_dir", name) for name in CHECKED_JOBS),
    *(
        ("scattered_dir", name)
        for name in CHECKED_JOBS
        if not name.startswith("stream_")
    ),
    *(("empty_dir", name) for name in CHECKED_JOBS if name != "validate_feature_table"),
    # Only this dataset has enough reference rows for distance metrics and enough captures to fill the buffer.
    *(
        ("large_dir", name)
        for name in (
            "drift_by_feature",
            "daily_drift",
            "analyze_drift",
            "stream_retention",
        )
    ),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases' rows. Jobs run concurrently since one small job leaves most cores idle."""

    def run_job(data_dir: str, name: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, data_dir))

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(case["tables"], case["name"]) for case in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (tables, name): pool.submit(run_job, request.getfixturevalue(tables), name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(request, results, tables, name):
    expected = expected_rows(request.getfixturevalue(tables), name)
    assert expected or tables == "empty_dir"
    assert_same_rows(results.pop((tables, name)).result(), expected)
