"""Tests for order KPIs by category and period."""

from datetime import date

from provendor.operators.orders import order_kpis_by_filter
from provendor.sources.schemas import ORDERS
from tests.support.plans import get_physical_plan
from tests.support.rows import create_df, index_by_key, order


def test_counts_distinct_suppliers_per_group_without_per_supplier_sums(spark):
    cases = [
        ("A", 2024, 1, "MRO"),
        ("A", 2024, 1, "Logistics"),
        ("A", 2024, 12, "MRO"),
        ("A", 2025, 1, "MRO"),
    ]
    cases += [("B", 2024, 12, None), (None, 2025, 2, "MRO")]
    rows = [
        order(f"P{n}", date(year, month, 3), supplier_id=supplier_id, category=category)
        for n, (supplier_id, year, month, category) in enumerate(cases)
    ]
    kpis_df = order_kpis_by_filter(create_df(spark, ORDERS, rows))
    supplier_aggregates = [
        node
        for node in get_physical_plan(kpis_df).splitlines()
        if "Aggregate(keys=[supplier_id" in node
    ]
    assert supplier_aggregates and not any(
        "sum(" in node for node in supplier_aggregates
    )
    supplier_counts = index_by_key(
        kpis_df.filter("category_filter = 'All'"), "period_label", "supplier_count"
    )
    assert supplier_counts == {
        "2024-01": 1,
        "2024-12": 2,
        "2025-01": 1,
        "2025-02": 0,
        "2024": 2,
        "2025": 1,
        "All": 2,
    }
