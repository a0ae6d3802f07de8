"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.support.compare import assert_same_rows, run_sql_file
from transitloom.plans.index import queries, list_sql_files

QUERIES_WITH_SQL = [name for name in queries() if name in list_sql_files()]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql_file(query, data_dir)
    assert expected
    assert_same_rows(results(query, data_dir), expected)


def test_distinct_patterns_returns_zero_total_for_empty_input(results, empty_dir):
    [total] = results("approx_distinct_patterns", empty_dir)
    assert list(total.values()) == ["all", "*", 0, 0, 0, 0]
