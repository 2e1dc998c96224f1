"""Helpers for comparing results and inspecting query plans."""

import math
import tempfile
from pathlib import Path

import duckdb
import pyarrow as pa

from hooplake.session import build_session


def start_session():
    """Start a local Spark session with a large UTC offset to expose time zone dependencies."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-"),
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a sorted list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row):
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        float(f"{value:.6f}") for value in row if isinstance(value, float)
    ]


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats within ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        for a, b in zip(actual_row, expected_row):
            both_float = isinstance(a, float) and isinstance(b, float)
            values_match = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_float
                else a == b
            )
            assert values_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    assert_rows(actual, expected)


def _columns(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def list_data_files(directory):
    """Recursively list the Parquet files in a directory. Each write generates new file names."""
    return sorted(Path(directory).rglob("*.parquet"))


def executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return executed_plan(df)
