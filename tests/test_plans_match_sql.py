"""Every query expressible in SQL returns the same rows as its reference SQL statement."""

import pytest

from tests.compare import assert_rows_equal, run_sql
from weirwatch.plans import catalog, sql

STATEMENTS = sql.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_plant_data(spark, small_dir, name):
    assert_rows_equal(
        catalog.discover_queries()[name](spark, small_dir),
        run_sql(STATEMENTS[name], small_dir),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_rows_equal(
        catalog.discover_queries()[name](spark, awkward_dir),
        run_sql(STATEMENTS[name], awkward_dir),
    )
