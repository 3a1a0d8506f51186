"""Test that every job with a reference SQL statement returns exactly the same rows as the SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coachyard.registry import discover_jobs
from coachyard.statements import sql_statement
from tests.support import assert_same_rows, run_sql, to_tuples

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_statement(job)]
SORTED_REPORTS = [
    name
    for name in JOBS_WITH_SQL
    if ".reports." in JOBS[name].__module__
    and "\nORDER BY" in sql_statement(JOBS[name])
]
# Each case is a (session fixture name, extract fixture name) pair.
CASES = [
    ("compiled", "sample"),
    ("spark", "messy"),
    ("huge", "messy"),
    ("spark", "empty"),
]


def compare(name, session, extract):
    assert_same_rows(
        JOBS[name](session, extract), run_sql(extract, sql_statement(JOBS[name]))
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    selected = [
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    yield {
        (name, case): pool.submit(compare, name, *map(request.getfixturevalue, case))
        for name, case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, case):
    comparisons[name, case].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_for_messy_extract(messy, name):
    assert run_sql(messy, sql_statement(JOBS[name])).num_rows > 0


@pytest.mark.parametrize("name", SORTED_REPORTS)
def test_report_sort_order_matches_reference_sql(spark, sample, name):
    assert to_tuples(JOBS[name](spark, sample)) == to_tuples(
        run_sql(sample, sql_statement(JOBS[name]))
    )
