"""Tests for quality inspection metrics against hand-computed results."""

from datetime import date

import pytest

from provendor.operators import audits, inspections
from provendor.plans.scope import Scope
from provendor.sources.schemas import INSPECTIONS, SUPPLIERS
from tests.support.rows import (
    create_df,
    inspection,
    index_by_key,
    order,
    receipt,
    supplier,
    tables,
    values,
)


def trace_inspections_to_suppliers(spark, inspection_rows, scope=Scope()):
    """Return the in-scope inspections, linked to suppliers S1 to S3 through receipts R1 to R3."""
    orders = [order(f"P{n}", date(2025, n, 1), supplier_id=f"S{n}") for n in (1, 2, 3)]
    receipts = [receipt(f"R{n}", f"P{n}") for n in (1, 1, 2, 3)]
    return scope.inspections(
        tables(
            spark,
            purchase_orders=orders,
            goods_receipts=receipts,
            quality_inspections=inspection_rows,
        )
    )


def inspection_in_month(month, receipt_id, rate, **overrides):
    inspection_id = f"{receipt_id}-{month}-{rate}"
    return inspection(
        inspection_id,
        receipt_id,
        rate,
        inspection_date=month and date(2025, month, 15),
        **overrides,
    )


def test_grades_change_just_above_each_threshold(spark):
    rows = [
        inspection(f"I{rate}", "R1", rate, defect_type="Other")
        for rate in (None, 2, 5, 5.01, 10, 10.01)
    ]
    graded_df = audits.grade_inspections(create_df(spark, INSPECTIONS, rows))
    assert values(
        graded_df, "defect_rate_pct", "computed_result", "computed_defect_type"
    ) == [
        (2, "Pass", None),
        (5, "Pass", "Other"),
        (5.01, "Conditional", "Other"),
        (10, "Conditional", "Other"),
        (10.01, "Fail", "Other"),
    ]


def test_scope_filters_inspections_by_order_date(spark):
    rows = [
        inspection_in_month(9, "R1", 1),
        inspection_in_month(9, "R1", 1),
        inspection_in_month(1, "R2", 2),
        inspection_in_month(1, "unknown", 3),
    ]
    assert values(
        trace_inspections_to_suppliers(
            spark, rows, Scope(date(2025, 1, 1), date(2025, 1, 31))
        ),
        "defect_rate_pct",
    ) == [1]


def test_histogram_bins_include_lower_bound(spark):
    histogram_df = inspections.defect_histogram(
        trace_inspections_to_suppliers(
            spark,
            [inspection_in_month(1, "R1", rate) for rate in (-0.1, 4, 5, 5.99, 6)],
        )
    )
    assert index_by_key(
        histogram_df, "bin_start", "inspection_count", "above_acceptable"
    ) == {-2: (1, 0), 4: (3, 1), 6: (1, 1)}


def test_heatmap_groups_by_supplier_name_and_fills_missing_cells(spark):
    names = {"S1": "Twin", "S2": "Twin", "S3": "Solo"}
    suppliers_df = create_df(
        spark,
        SUPPLIERS,
        [supplier(supplier_id, name=name) for supplier_id, name in names.items()],
    )
    rows = [
        inspection_in_month(1, "R1", 2),
        inspection_in_month(1, "R2", 4),
        inspection_in_month(None, "R2", 9),
        inspection_in_month(2, "R3", 1),
    ]
    heatmap_df = inspections.defect_heatmap(
        trace_inspections_to_suppliers(spark, rows), suppliers_df
    )
    assert values(heatmap_df, *heatmap_df.columns) == [
        ("Solo", date(2025, 1, 1), 0, 0, 1),
        ("Solo", date(2025, 2, 1), 1, 1, 1),
        ("Twin", date(2025, 1, 1), 2, 3, 5),
        ("Twin", date(2025, 2, 1), 0, 0, 5),
    ]


def test_defect_trends(spark):
    improving_rows = [
        inspection_in_month(1, "R1", 12),
        inspection_in_month(2, "R1", 10),
        inspection_in_month(5, "R1", 4),
    ]
    flat_rows = [
        inspection_in_month(1, "R2", 0.1),
        inspection_in_month(1, "R2", 0.5),
        inspection_in_month(2, "R2", 0.3),
    ]
    trends_df = inspections.supplier_defect_trend(
        trace_inspections_to_suppliers(
            spark, [*improving_rows, *flat_rows, inspection_in_month(1, "R3", 7)]
        )
    )
    assert index_by_key(trends_df, "supplier_id", "slope", "r_squared") == {
        "S1": pytest.approx((-2, 1)),
        "S2": (0, None),
    }


def test_previous_share_uses_immediately_preceding_quarter(spark):
    defects = [(1, "Surface"), (4, "Surface"), (5, "Other"), (10, "Surface")]
    shift_df = inspections.defect_type_shift(
        trace_inspections_to_suppliers(
            spark,
            [
                inspection_in_month(month, "R1", 9, defect_type=defect_type)
                for month, defect_type in defects
            ],
        )
    )
    assert [
        row[1:]
        for row in values(
            shift_df, "quarter_start", "defect_type", "share_pct", "previous_share_pct"
        )
    ] == [
        ("Surface", 100, None),
        ("Other", 50, 0),
        ("Surface", 50, 100),
        ("Surface", 100, None),
    ]
