"""Check the corpus queries that can be expressed in plain SQL against their SQL definitions."""

import pytest

from tests.support import assert_matches_definition
from tillwatch.llm.queries import best_matches, duplicate_documents


@pytest.mark.parametrize("query", [best_matches, duplicate_documents])
def test_query_matches_sql_definition(spark, sample_data, query):
    assert assert_matches_definition(
        query(spark, sample_data), query.__name__, sample_data
    )
