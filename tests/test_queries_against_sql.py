"""Test that every query with reference SQL returns exactly the same rows as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shrinkfit.cli import available_queries, query_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in available_queries().items() if query_sql(query)
}

# Maps each scenario to the names of its session and tables fixtures.
SCENARIOS = {
    "ordinary": ("spark", "tables"),
    "awkward_without_broadcast": ("no_broadcast", "awkward_tables"),
    "nothing_to_train_on": ("spark", "untrained_tables"),
}


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently. On tables this small, a single query would leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["situation"], case["name"]): pool.submit(
            lambda query, session, data_dir: query(session, data_dir).toArrow(),
            QUERIES[case["name"]],
            *map(request.getfixturevalue, SCENARIOS[case["situation"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("situation", SCENARIOS)
def test_query_matches_its_sql(request, results, situation, name):
    data_dir = request.getfixturevalue(SCENARIOS[situation][1])
    assert_same_rows(
        results[situation, name].result(), run_sql(data_dir, query_sql(QUERIES[name]))
    )
