"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from flowloom.runtime.limits import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from flowloom.runtime.staging import local_table

# Force small test inputs to use the query plans intended for large, skewed data.
LARGE_DATA_CONF = {
    GROUP_ROWS_SETTING: "7",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def minute(index: int) -> datetime:
    """Return the start time of the one-minute window at ``index``."""
    return datetime(2024, 1, 1) + timedelta(minutes=index)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = local_table(spark, enumerate(values), f"place int, value {data_type}")
    return collect_column(
        df.withColumn("value", function(col("value"))), "value", by="place"
    )


def collect_column(df: DataFrame, column: str, by: str | Sequence[str]) -> list:
    """Collect the values of one column, ordered by the ``by`` columns."""
    sort_keys = [by] if isinstance(by, str) else list(by)
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in sort_keys])
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    tolerances = [
        1e-5 if "float" in type_name else 1e-9 for _, type_name in _columns(actual)
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, actual_value, expected_value, tolerance in zip(
            actual.column_names, actual_row, expected_row, tolerances
        ):
            assert _values_close(
                actual_value, expected_value, tolerance
            ), f"{name} is {actual_value!r} instead of {expected_value!r} in {actual_row}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        name
        for name, type_name in _columns(table)
        if not type_name.startswith(("list", "float", "double"))
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
