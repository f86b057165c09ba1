"""Helpers for comparing results with each other and with the reference SQL queries."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from doseledger.queries.definitions import definition_sql, macro_sql

INPUT_TABLES = ("raw_patients", "raw_providers", "raw_vaccinations", "landing_lines")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(macro_sql() + definition_sql(name), data_dir)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}") if abs(value) > 1e-11 else 0.0
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    return (
        tuple(_normalize_value(item) for item in value)
        if isinstance(value, list)
        else value
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{', '.join(f'{field.name}: {_type_name(field.type)}' for field in data_type)}>"
    return str(data_type)


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    *,
    in_order: bool = False,
) -> None:
    """Assert that column names, types and rows match, including duplicate rows."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    columns, expected_columns = (
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    unexpected = Counter(rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {list(unexpected.items())[:3]}, missing: {list(missing.items())[:3]}"
    assert not in_order or rows == expected_rows, "the rows are in another order"
