"""Test every exact query against its reference SQL on the sample tables."""

import pytest

from tests.expected import EXPECTED_SQL
from tests.support import assert_matches_sql


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
