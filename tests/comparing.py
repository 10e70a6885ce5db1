"""Helpers for comparing results as multisets of rows and querying a data directory with DuckDB."""

import importlib
import importlib.util
import re
from collections import Counter

import duckdb

from tests.datasets import TABLES


def _comparable(value):
    if isinstance(value, float):
        # A small relative offset moves short decimals such as 0.125 off rounding boundaries.
        return float(f"{value * (1 + 3.1e-12):.9g}")
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_comparable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, rounding floats for comparison."""
    return Counter(
        map(_comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_reference_sql(job) -> str | None:
    """Return the reference SQL constant named after the job in its sibling `_sql` module, if any."""
    sql_module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(sql_module_name) and getattr(
        importlib.import_module(sql_module_name), job.__name__.upper(), None
    )


def check_against_sql(spark, data_dir: str, job) -> Counter:
    """Run a job, compare it with any reference SQL, check its physical plan and return its rows."""
    result = job(spark, data_dir)
    actual_rows = to_multiset(result)
    if get_reference_sql(job):
        expected_columns, expected_rows = run_sql(data_dir, get_reference_sql(job))
        assert expected_rows
        assert result.columns == expected_columns
        assert actual_rows == to_multiset(expected_rows)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    return actual_rows
