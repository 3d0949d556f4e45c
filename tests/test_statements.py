"""Compare Spark query results with the DuckDB reference SQL for every query that has one."""

import pytest

from milepost.plans.catalog import named_queries
from milepost.plans.statements import list_statement_names
from tests.support.builders import write_tables
from tests.support.compare import diff_tables, run_statement
from tests.support.plans import is_valid_plan

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in list_statement_names() if name in QUERIES]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, str(data_dir))
    expected = run_statement(name, data_dir)
    assert diff_tables(result_df.toArrow(), expected) == ""
    # count() prunes every column, so it exercises a very different Spark plan.
    assert result_df.count() == expected.num_rows > 0
    if tables == "awkward_dir":
        assert [
            column
            for column in result_df.columns
            if not is_valid_plan(result_df.select(column))
        ] == []


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, str(write_tables(tmp_path))).collect() == []
