"""Test that every query with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from tallyhouse.cli import discover_queries
from tallyhouse.session import run_concurrently
from tests.support import assert_matches_sql, get_physical_plan

# Physical operators that evaluate every pair of rows or serialize rows to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_reference_sql(query):
    module_name = query.__module__.replace(".queries", ".duckdb_sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


def assert_matches_reference(spark, query, data_dir):
    result_df = query(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    assert_matches_sql(result_df, data_dir, get_reference_sql(query))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, query):
    # Run concurrently to save time, in separate sessions because the views have fixed names.
    run_concurrently(
        spark,
        lambda: assert_matches_reference(spark.newSession(), query, sample_dir),
        lambda: assert_matches_reference(spark.newSession(), query, awkward_dir),
        lambda: assert_matches_reference(spark.newSession(), query, empty_dir),
    )
