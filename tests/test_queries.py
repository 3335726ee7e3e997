"""Check each named query against its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from taplake.cli import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# These queries preserve each record's JSON value, but not its whitespace or escaping.
JSON_COLUMNS_BY_QUERY = {
    "bronze_ingest": ["payload"],
    "bronze_to_json_lines": ["payload"],
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, as one cannot saturate the cores on small tables."""

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, request, name, tables):
    result = results[name, tables].result()
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        result, SQL_STATEMENTS[name], data_dir, JSON_COLUMNS_BY_QUERY.get(name, ())
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_reference_sql_is_empty_iff_input_is_empty(results, name, tables):
    assert (results[name, tables].result().num_rows == 0) == (tables == "empty_tables")
