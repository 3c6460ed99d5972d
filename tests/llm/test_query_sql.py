"""Tests that the exact corpus queries return the same schema and rows as their SQL equivalents."""

import pytest

from tallybook.llm.queries import document_duplicate_groups, exact_embedding_neighbours
from tallybook.llm.query_sql import (
    DOCUMENT_DUPLICATE_GROUPS_SQL,
    EXACT_EMBEDDING_NEIGHBOURS_SQL,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    document_duplicate_groups: DOCUMENT_DUPLICATE_GROUPS_SQL,
    exact_embedding_neighbours: EXACT_EMBEDDING_NEIGHBOURS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])
