"""Compare Spark results with SQL run by DuckDB over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
CROSS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("EvalPython", "InPandas", "InArrow")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task of the final stage."""
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _sort_key(row: tuple, float_mask: list[bool]) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    exact = [value for value, is_float in zip(row, float_mask) if not is_float]
    floats = [
        value and f"{value:.6f}" for value, is_float in zip(row, float_mask) if is_float
    ]
    return repr(exact), repr(floats)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    float_mask = [data_type == "double" for _, data_type in df.dtypes]
    actual = sorted(
        map(tuple, df.collect()), key=lambda row: _sort_key(row, float_mask)
    )
    expected = sorted(map(tuple, expected), key=lambda row: _sort_key(row, float_mask))
    for got, want in zip(actual, expected):
        rows_match = got == want or (
            len(got) == len(want) and all(map(_values_match, got, want))
        )
        assert (
            rows_match
        ), f"{got} != {want} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL query's result."""
    connection = connect_duckdb(data_dir)
    columns = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected_types = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in columns
    ]
    assert df.dtypes == expected_types, f"{df.dtypes} != {expected_types}"
    assert_rows(df, connection.sql(sql).fetchall())
