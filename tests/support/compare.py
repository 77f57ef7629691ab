"""Helpers for comparing Spark results with their SQL definitions evaluated in DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from provendor.definitions import get_sql_definition
from provendor.sources.schemas import BASE_TABLES, EXPORT_LINES, ORDER_UPDATES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL over the Parquet tables in ``data_dir``. Spilling is disabled, so the query must fit in memory."""
    with duckdb.connect(config={"temp_directory": "", "memory_limit": "8GB"}) as conn:
        for spec in (*BASE_TABLES, ORDER_UPDATES, EXPORT_LINES):
            path = Path(data_dir, f"{spec.name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(spec.name)
        return conn.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB and return its result."""
    return run_sql(get_sql_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"array<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so floating-point error does not affect the order."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(found, datetime) and isinstance(wanted, datetime):
        return found.replace(tzinfo=found.tzinfo or UTC) == wanted.replace(
            tzinfo=wanted.tzinfo or UTC
        )
    return found == wanted
