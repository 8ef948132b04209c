"""Each named query with a SQL statement returns the rows that statement gives."""

from __future__ import annotations

import pytest

from featurepulse.plans import sql, warehouse
from tests.frames import assert_same_rows, duck_result, spark_rows

NAMES = [n for n in sql.names() if hasattr(warehouse, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    actual = getattr(warehouse, name)(spark, base)
    columns, expected = duck_result(base, sql.statement(name))
    assert columns == actual.columns
    assert_same_rows(spark_rows(actual), expected)
