"""Helpers for running the reference SQL and comparing results regardless of row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from shoptrail.queries.definitions import build_definition_sql
from shoptrail.sources.datasets import DATASETS


def run_reference_sql(name, data_dir, select_sql="SELECT * FROM result"):
    """Run `select_sql` over the named reference query's result in DuckDB, and return the column names and rows."""
    with duckdb.connect() as conn:
        for dataset in DATASETS:
            conn.execute(
                f"CREATE VIEW {dataset} AS SELECT * FROM '{data_dir}/{dataset}.parquet'"
            )
        relation = conn.sql(
            f"WITH result AS ({build_definition_sql(name)}) {select_sql}"
        )
        return list(relation.columns), relation.fetchall()


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
