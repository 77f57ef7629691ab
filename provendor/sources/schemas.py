"""Schemas and constraints for the procurement tables.

Source systems do not enforce these constraints. Reports therefore tolerate rows that violate them, data quality checks
count those rows, and the export loader rejects them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The material categories that reports can be filtered by.
CATEGORIES = ("Raw Materials", "Packaging", "Electronics", "Logistics", "MRO")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, column types (primary key first), constraints and date column."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    parent: TableSpec | None = None
    dated_by: str | None = None

    @property
    def key(self) -> str:
        """The primary key column. Child tables reference it through a foreign key of the same name."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def columns_of(self, *dtypes: str) -> list[str]:
        """Return the names of the columns that have one of the given data types."""
        return [column for column, dtype in self.columns.items() if dtype in dtypes]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. ``limit(0)`` lets the optimizer prune downstream work."""
        return spark.createDataFrame([], self.ddl).limit(0)


SUPPLIERS = TableSpec(
    name="suppliers",
    columns={
        "supplier_id": "string",
        "name": "string",
        "category": "string",
        "country": "string",
        "city": "string",
        "contact_email": "string",
        "contact_phone": "string",
        "contract_start": "date",
        "contract_end": "date",
        "payment_terms": "string",
        "baseline_price_index": "double",
        "is_active": "int",
    },
    required=("name", "category", "country"),
    defaults={"baseline_price_index": 100, "is_active": 1},
)

ORDERS = TableSpec(
    name="purchase_orders",
    columns={
        "po_id": "string",
        "supplier_id": "string",
        "material_name": "string",
        "category": "string",
        "quantity": "double",
        "unit": "string",
        "unit_price": "double",
        "total_value": "double",
        "order_date": "date",
        "expected_delivery": "date",
        "actual_delivery": "date",
        "status": "string",
    },
    required=(
        "supplier_id",
        "material_name",
        "quantity",
        "unit_price",
        "order_date",
        "expected_delivery",
        "status",
    ),
    allowed={"status": ("Pending", "Delivered", "Delayed", "Cancelled")},
    defaults={"unit": "units"},
    parent=SUPPLIERS,
    dated_by="order_date",
)

RECEIPTS = TableSpec(
    name="goods_receipts",
    columns={
        "receipt_id": "string",
        "po_id": "string",
        "received_date": "date",
        "received_quantity": "double",
        "condition": "string",
        "warehouse_location": "string",
        "received_by": "string",
    },
    required=("po_id", "received_date", "received_quantity", "condition"),
    allowed={"condition": ("Accepted", "Rejected", "Partial")},
    parent=ORDERS,
    dated_by="received_date",
)

INSPECTIONS = TableSpec(
    name="quality_inspections",
    columns={
        "inspection_id": "string",
        "receipt_id": "string",
        "inspection_date": "date",
        "inspector_name": "string",
        "defect_rate_pct": "double",
        "defect_type": "string",
        "inspection_result": "string",
        "remarks": "string",
    },
    required=(
        "receipt_id",
        "inspection_date",
        "inspector_name",
        "defect_rate_pct",
        "inspection_result",
    ),
    allowed={"inspection_result": ("Pass", "Fail", "Conditional")},
    ranges={"defect_rate_pct": (0, 100)},
    parent=RECEIPTS,
    dated_by="inspection_date",
)

COMMUNICATIONS = TableSpec(
    name="communications",
    columns={
        "comm_id": "string",
        "supplier_id": "string",
        "comm_date": "date",
        "channel": "string",
        "subject": "string",
        "priority": "string",
        "response_time_hours": "double",
        "resolved": "string",
    },
    required=("supplier_id", "comm_date", "channel", "subject", "resolved"),
    allowed={
        "channel": ("Email", "Call", "Meeting", "Portal"),
        "priority": ("Low", "Normal", "High", "Critical"),
        "resolved": ("Yes", "No"),
    },
    defaults={"priority": "Normal", "resolved": "No"},
    parent=SUPPLIERS,
    dated_by="comm_date",
)

CONTRACTS = TableSpec(
    name="contracts",
    columns={
        "contract_id": "string",
        "supplier_id": "string",
        "start_date": "date",
        "end_date": "date",
        "value_inr": "double",
        "sla_lead_time_days": "int",
        "sla_defect_limit_pct": "double",
        "penalty_clause": "string",
        "renewal_status": "string",
    },
    required=(
        "supplier_id",
        "start_date",
        "end_date",
        "value_inr",
        "sla_lead_time_days",
        "renewal_status",
    ),
    allowed={"renewal_status": ("Active", "Expired", "Renewed", "Under Review")},
    defaults={"sla_defect_limit_pct": 5},
    parent=SUPPLIERS,
)

# In dependency order: parent tables come before their children.
BASE_TABLES = (SUPPLIERS, ORDERS, RECEIPTS, INSPECTIONS, COMMUNICATIONS, CONTRACTS)

# Change data capture (CDC) feed for orders; each row holds the full order after the change.
ORDER_UPDATES = TableSpec(
    "order_updates",
    {"update_id": "bigint", "changed_at": "timestamp", **ORDERS.columns},
)

# Raw CSV exports of the base tables, one row per record together with its file's header.
EXPORT_LINES = TableSpec(
    "export_lines",
    {
        "line_id": "bigint",
        "table_name": "string",
        "file_name": "string",
        "header_line": "string",
        "record_line": "string",
    },
)

RISK_SCORES = TableSpec(
    "supplier_risk_scores",
    {
        "supplier_id": "string",
        "name": "string",
        "category": "string",
        "on_time_rate": "double",
        "avg_defect_rate": "double",
        "risk_score": "double",
        "risk_label": "string",
        "predicted_label": "string",
    },
)

FORECASTS = TableSpec(
    "lead_time_forecasts",
    {
        "supplier_id": "string",
        "month": "date",
        "predicted_lead_time_days": "double",
        "lower_95": "double",
        "upper_95": "double",
    },
)

ANOMALY_FLAGS = TableSpec(
    "anomaly_flags",
    {
        "inspection_id": "string",
        "receipt_id": "string",
        "po_id": "string",
        "supplier_id": "string",
        "supplier_name": "string",
        "received_date": "date",
        "defect_rate_pct": "double",
        "fulfillment_ratio": "double",
        "delivery_delay_days": "int",
        "anomaly_score": "double",
        "is_anomaly": "int",
    },
)
