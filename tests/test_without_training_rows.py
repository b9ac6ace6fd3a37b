"""Test that queries without a SQL equivalent also handle an empty ratings table."""

import pytest

from shrinkfit.cli import available_queries, query_sql
from tests.comparison import collect_sorted_tuples

QUERIES = {
    name: query for name, query in available_queries().items() if not query_sql(query)
}


def test_coverage_filter_marks_all_rows_uncovered_without_training_data(
    spark, untrained_tables
):
    coverage_df = QUERIES["approx_coverage_filter"](spark, untrained_tables)
    assert collect_sorted_tuples(coverage_df.select("maybe_covered").distinct()) == [
        (False,)
    ]
