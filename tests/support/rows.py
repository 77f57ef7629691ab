"""Factories for small test tables. Rows have valid, typical defaults, so a test overrides only the fields it needs.

All names and values are synthetic.
"""

import itertools
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from provendor.sources.schemas import TableSpec
from provendor.sources.tables import Tables

TODAY = date(2026, 4, 9)
DEFAULT_ORDER_DATE = date(2025, 1, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_id_counter = itertools.count(1)


def add_days(base_date: date, days: int | None) -> date | None:
    return None if days is None else base_date + timedelta(days=days)


def supplier(supplier_id: str = "S1", **values) -> dict:
    defaults = {
        "name": f"Name of {supplier_id}",
        "category": "MRO",
        "country": "Utopia",
        "baseline_price_index": 100,
    }
    return {"supplier_id": supplier_id, **defaults, "is_active": 1, **values}


def order(
    po_id: str | None = None,
    placed: date = DEFAULT_ORDER_DATE,
    promised: int | None = 10,
    took: int | None = 10,
    **values,
):
    """Build an order dated ``placed``, with expected (``promised``) and actual (``took``) lead times in days."""
    return {
        "po_id": po_id or f"P{next(_id_counter):06d}",
        "supplier_id": "S1",
        "material_name": "Bolt",
        "category": "MRO",
        "quantity": 100,
        "unit": "units",
        "unit_price": 100,
        "total_value": 10_000,
        "order_date": placed,
        "expected_delivery": add_days(placed, promised),
        "actual_delivery": add_days(placed, took),
        "status": "Delivered",
        **values,
    }


def receipt(receipt_id: str, po_id: str | None, **values) -> dict:
    defaults = {
        "received_date": add_days(DEFAULT_ORDER_DATE, 10),
        "received_quantity": 100,
        "condition": "Accepted",
    }
    return {"receipt_id": receipt_id, "po_id": po_id, **defaults, **values}


def inspection(
    inspection_id: str, receipt_id: str | None, rate: float | None = 1, **values
) -> dict:
    defaults = {
        "inspection_date": add_days(DEFAULT_ORDER_DATE, 12),
        "inspector_name": "Inspector",
        "inspection_result": "Pass",
    }
    return {
        "inspection_id": inspection_id,
        "receipt_id": receipt_id,
        "defect_rate_pct": rate,
        **defaults,
        **values,
    }


def contact(response_hours: float | None = 10, **values) -> dict:
    defaults = {
        "supplier_id": "S1",
        "comm_date": DEFAULT_ORDER_DATE,
        "channel": "Email",
        "subject": "Query",
        "priority": "Normal",
    }
    return {
        "comm_id": f"M{next(_id_counter):06d}",
        **defaults,
        "response_time_hours": response_hours,
        "resolved": "Yes",
        **values,
    }


def contract(contract_id: str, start: date | None, end: date | None, **values) -> dict:
    defaults = {
        "supplier_id": "S1",
        "value_inr": 1e6,
        "sla_lead_time_days": 14,
        "sla_defect_limit_pct": 5,
    }
    term_fields = {"start_date": start, "end_date": end, "renewal_status": "Active"}
    return {"contract_id": contract_id, **defaults, **term_fields, **values}


def update(update_id: int, offset_minutes: int, po_id: str, **values) -> dict:
    changed_at = datetime(2026, 4, 10, tzinfo=UTC) + timedelta(minutes=offset_minutes)
    return {"update_id": update_id, "changed_at": changed_at, **order(po_id, **values)}


def make_export_lines(table_name: str, header: str, *records: str) -> list[dict]:
    source_metadata = {
        "table_name": table_name,
        "file_name": f"{table_name}.csv",
        "header_line": header,
    }
    return [
        {"line_id": next(_id_counter), **source_metadata, "record_line": record}
        for record in records
    ]


def create_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows))


def tables(spark: SparkSession, **rows_by_table: Iterable[dict]) -> Tables:
    """Build the base tables from rows keyed by table name. Omitted tables are empty."""
    return Tables(lambda spec: create_df(spark, spec, rows_by_table.get(spec.name, ())))


def append_parquet_files(
    folder: Path, rows_by_table: Mapping[TableSpec, Iterable[dict]]
) -> str:
    """Append one Parquet file to each given table in ``folder``. An atomic rename keeps partial files hidden."""
    for spec, rows in rows_by_table.items():
        table_dir = folder / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(spec, rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(
            table_dir / f"part-{next(_id_counter):08d}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def index_by_key(df: DataFrame, key_column: str, *columns: str) -> dict:
    """Map each key in ``key_column`` to its column value, or a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key_column, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
