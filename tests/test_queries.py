"""Tests that apply to every named query."""

import pytest

from tests.support import assert_matches_definition
from weekpulse.catalog import named_queries
from weekpulse.definitions import sql_definition

QUERIES = named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_definition(spark, folders, name, data):
    assert_matches_definition(spark, QUERIES[name], folders[data])


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
