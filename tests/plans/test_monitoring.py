"""Tests for the alert ticket lifecycle across runs and for feature drift against a hand-calculated example."""

import math
from datetime import date

import pytest

from provendor.models.drift import compute_feature_drift
from provendor.plans.jobs.monitoring import sync_alert_tickets, sync_tickets
from provendor.sources import upserts
from provendor.sources.schemas import (
    BASE_TABLES,
    COMMUNICATIONS,
    CONTRACTS,
    ORDERS,
    SUPPLIERS,
)
from tests.support.rows import (
    DEFAULT_ORDER_DATE,
    TODAY,
    add_days,
    contact,
    contract,
    order,
    supplier,
    tables,
    values,
    append_parquet_files,
)
from tests.support.stops import stopped_at


def test_alert_types_at_threshold_boundaries(spark, tmp_path):
    rows = dict.fromkeys(BASE_TABLES, ()) | {
        SUPPLIERS: [supplier(), supplier("S2", is_active=0)],
        ORDERS: [
            order(f"P{days}", TODAY, promised=days, took=None, status="Pending")
            for days in (-1, 0, None)
        ],
        COMMUNICATIONS: [
            contact(comm_id=f"M{age}", comm_date=add_days(TODAY, -age), resolved="No")
            for age in (2, 3, 3)
        ],
        CONTRACTS: [
            contract(f"C{days}", DEFAULT_ORDER_DATE, add_days(TODAY, days))
            for days in (-1, 0, 30, 31)
        ],
    }
    assert values(
        sync_alert_tickets(spark, append_parquet_files(tmp_path, rows)),
        "alert_type",
        "subject_id",
    ) == [
        ("expiring_contract", "C0"),
        ("expiring_contract", "C30"),
        ("high_risk", "S1"),
        ("overdue_order", "P-1"),
        ("stale_contact", "M3"),
    ]


def test_ticket_lifecycle_survives_interrupted_run(spark, out):
    def run_sync(day_offset, **supplier_by_order):
        overdue = [
            order(po_id, status="Pending", supplier_id=supplier_id)
            for po_id, supplier_id in supplier_by_order.items()
        ]
        tickets = sync_tickets(
            spark,
            tables(spark, purchase_orders=overdue),
            out,
            add_days(TODAY, day_offset),
        )
        return values(tickets, "subject_id", "opened_on", "closed_on", "supplier_id")

    run_sync(0, P1="S1", P2="S1")
    with stopped_at(upserts, "write_document"):
        run_sync(1, P2=None)
    assert (
        run_sync(1, P2=None)
        == run_sync(1, P2=None)
        == [("P1", TODAY, add_days(TODAY, 1), "S1"), ("P2", TODAY, None, None)]
    )
    assert run_sync(2, P1="S2")[1:] == [
        ("P1", add_days(TODAY, 2), None, "S2"),
        ("P2", TODAY, add_days(TODAY, 2), None),
    ]


def test_drift_uses_baseline_decile_bins(spark):
    july, august = date(2025, 7, 1), date(2025, 8, 1)
    rows = [
        (day, "price", float(value))
        for day in (date(2025, 6, 30), july)
        for value in range(10)
    ]
    rows += [(august, "price", 0.0)] * 5 + [
        (august, "price", None),
        (None, "price", 1.0),
        (august, "new", 1.0),
    ]
    report = compute_feature_drift(
        spark.createDataFrame(rows, "day date, feature string, value double"),
        july,
        limit=0.2,
    )
    psi = 0.45 * math.log(5.5) + 9 * 0.05 * math.log(2)
    expected = [
        ("price", july, 10, 10, 0, False),
        ("price", august, 10, 5, pytest.approx(psi), True),
    ]
    assert values(report, *report.columns) == expected
