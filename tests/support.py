"""Test helpers for comparing query results across engines."""

import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, rand, spark_partition_id

# Disable automatic broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def inject_failure(df):
    """Add a filter that makes any job evaluating the DataFrame fail during execution."""
    return df.filter(assert_true(rand() > 1, "stopped on purpose").isNull())


def get_max_partition_share(df):
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = Counter(
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df) -> str:
    """Return the physical plan printed by `df.explain()`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)


def rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to sorted tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_type(data_type):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_tables_equal(actual: pa.Table, expected: pa.Table):
    """Assert that two Arrow tables have the same columns, types and rows."""
    actual_schema = _normalize_type(pa.struct(actual.schema))
    expected_schema = _normalize_type(pa.struct(expected.schema))
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows_equal(actual, expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    assert_tables_equal(df.toArrow(), run_sql(data_dir, sql))
