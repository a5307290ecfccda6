"""Each query with reference SQL returns the same rows as DuckDB does over the same tables."""

import pytest

from retailmart import jobs
from retailmart.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck_for


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    con = duck_for(sf001)
    assert_same(rows_of_spark(df), rows_of_duck(con, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    con = duck_for(odd_dir)
    assert_same(rows_of_spark(df), rows_of_duck(con, REFERENCE_SQL[name]))
