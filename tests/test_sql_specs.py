"""Check that each query with a SQL spec returns the same rows as the spec on typical, edge-case and empty data."""

from functools import partial
from pathlib import Path

import pytest

import mandilake
from mandilake.cli import discover_queries
from mandilake.session import run_in_parallel
from mandilake.sql_specs import load_statement
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL_SPEC_NAMES = sorted(
    file.stem
    for file in Path(mandilake.__file__).parent.glob("*/sql/*.sql")
    if file.stem in QUERIES
)


@pytest.mark.parametrize("name", SQL_SPEC_NAMES)
def test_query_matches_sql_spec(spark, name, medium_data, odd_data, empty_data):
    def check_query(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, load_statement(name), data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
            if node in plan
        ]

    run_in_parallel(
        spark,
        {
            data_dir: partial(check_query, data_dir)
            for data_dir in (medium_data, odd_data, empty_data)
        },
    )
