"""Tests that each query matches its documented schema and the results of its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from frostlane.catalog import discover_queries, load_reference_sql
from tests.support import assert_same_table, connect_duckdb

QUERIES = discover_queries()
STATEMENTS = load_reference_sql()

QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(re.findall(r"\*\*(\w+)\*\*.*\n  `(.*)`", QUERY_DOCS))

# This query registers views under fixed names, so it cannot run concurrently in one session.
SERIAL_QUERY = "publish_reporting_views"


def run(spark: SparkSession, name: str, path: str) -> pa.Table:
    result_df = QUERIES[name](spark, path)
    assert ", ".join(map(" ".join, result_df.dtypes)) == DOCUMENTED_COLUMNS[name]
    return result_df.toArrow()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, sample, awkward, empty, name):
    def compare(path: str) -> None:
        assert_same_table(
            run(spark, name, path), connect_duckdb(path), STATEMENTS[name]
        )

    with ThreadPoolExecutor(1 if name == SERIAL_QUERY else 3) as pool:
        futures = {
            path: pool.submit(compare, path) for path in (sample, awkward, empty)
        }
    assert {
        path: future.exception() for path, future in futures.items()
    } == dict.fromkeys(futures)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_runs_on_empty_tables(spark, empty, name):
    row_count = run(spark, name, empty).num_rows
    assert row_count == 120 if name == "warehouse_constraint_audit" else row_count <= 16
