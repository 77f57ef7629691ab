"""End-to-end report tests on small tables with hand-computed results, covering nulls, ties and range boundaries."""

import math
from datetime import date

import pytest
from pytest import approx

from provendor.catalog import COMMANDS_BY_NAME
from provendor.operators import scorecard
from provendor.sources.schemas import BASE_TABLES, RISK_SCORES
from tests.support.rows import (
    DEFAULT_ORDER_DATE,
    TODAY,
    add_days,
    contact,
    contract,
    create_df,
    inspection,
    order,
    receipt,
    supplier,
    values,
    append_parquet_files,
)

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 3, 31)
OUT_OF_RANGE_ORDERS = [
    order(placed=add_days(FIRST_DAY, -1)),
    order(placed=add_days(LAST_DAY, 1)),
    order(order_date=None),
]


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a report on input rows keyed by table name and returns the sorted result rows."""

    def run_report(name, **rows_by_table):
        result_df = COMMANDS_BY_NAME[name](
            spark,
            append_parquet_files(
                tmp_path,
                {spec: rows_by_table.get(spec.name, ()) for spec in BASE_TABLES},
            ),
        )
        return values(result_df, *result_df.columns)

    return run_report


def build_inspection_tables(*cases):
    """Build an order, receipt and inspection per pair of order and inspection overrides. Inspections are duplicated."""
    return {
        "purchase_orders": [
            order(f"P{n}", **overrides) for n, (overrides, _) in enumerate(cases)
        ],
        "goods_receipts": [receipt(f"R{n}", f"P{n}") for n in range(len(cases))],
        "quality_inspections": [
            inspection(f"I{n}", f"R{n}", **overrides)
            for n, (_, overrides) in enumerate(cases)
        ]
        * 2,
    }


def test_row_counts_include_duplicates(report):
    counts = dict(
        report(
            "table_row_counts",
            suppliers=[supplier()],
            goods_receipts=[receipt("R1", None)] * 3,
        )
    )
    assert counts == {spec.name: 0 for spec in BASE_TABLES} | {
        "suppliers": 1,
        "goods_receipts": 3,
    }


def test_detects_violations_of_all_nine_lifecycle_rules(report):
    violations = report(
        "check_lifecycle_rules",
        purchase_orders=[
            order("sound", took=1),
            order("undated", took=None, status="Delayed"),
            order("cancelled", took=0, status="Cancelled"),
            order("unknown", status=None, order_date=None),
        ],
        goods_receipts=[
            *[receipt("R1", "sound")] * 2,
            receipt("R2", "cancelled"),
            receipt("R3", "cancelled"),
        ],
        quality_inspections=[
            *[inspection("I1", "R1")] * 2,
            inspection("I2", "R2"),
            inspection("I3", "R2"),
        ],
        communications=[
            *[contact(0, comm_id="timed", resolved="No")] * 2,
            contact(None, resolved="No"),
            contact(None),
        ],
        contracts=[
            contract("one day", DEFAULT_ORDER_DATE, DEFAULT_ORDER_DATE),
            contract("open", DEFAULT_ORDER_DATE, None),
            contract("C", DEFAULT_ORDER_DATE, TODAY),
        ],
    )
    assert violations == [
        ("completed_undated", "undated"),
        ("no_inspection", "R3"),
        ("no_receipt", "undated"),
        ("nonpositive_lead_time", "cancelled"),
        ("open_but_dated", "cancelled"),
        ("several_inspections", "R2"),
        ("several_receipts", "cancelled"),
        ("start_not_before_end", "one day"),
        ("unresolved_but_timed", "timed"),
    ]


def test_status_mix_is_case_sensitive_and_includes_both_date_bounds(report):
    rows = [
        order(placed=FIRST_DAY),
        order(placed=LAST_DAY),
        order(),
        order(status="delivered"),
        order(status=None),
    ]
    status_mix = report("order_status_mix", purchase_orders=rows + OUT_OF_RANGE_ORDERS)
    assert status_mix == [("Delivered", 3, 75), ("delivered", 1, 25)]


@pytest.mark.parametrize(
    ("others", "expected"), [(1, (2, 2, 2 / 3, 2)), (6, (2, 12, 4, 0.5))]
)
def test_seasonal_ratio_denominator_is_at_least_one(report, others, expected):
    order_dates = [
        date(2020, 7, 1),
        date(2025, 9, 30),
        *[date(2025, 6, 30), date(2025, 10, 1)] * others,
        None,
    ]
    assert report(
        "seasonal_order_ratio",
        purchase_orders=[order(order_date=day) for day in order_dates],
    ) == [expected]


def test_cost_variance_requires_price_and_baseline(report):
    prices = [
        ("S1", 100),
        ("S1", 130),
        ("S1", 85),
        ("S1", None),
        ("S2", 5),
        ("unknown", 5),
    ]
    actual = report(
        "supplier_cost_variance",
        suppliers=[supplier(is_active=0), supplier("S2", baseline_price_index=0)],
        purchase_orders=[
            order(supplier_id=supplier_id, unit_price=price)
            for supplier_id, price in prices
        ],
    )
    assert actual == [("S1", "Name of S1", 3, 1, approx(5), approx(30))]


def test_order_kpis_count_unknown_category_only_under_all(report):
    unknown_category_order = order(
        category="mro", status="Pending", supplier_id="S2", total_value=None
    )
    rows = [
        order(),
        order(took=11, supplier_id=None),
        order(promised=None, took=13),
        unknown_category_order,
        *OUT_OF_RANGE_ORDERS,
    ]
    kpis = {
        "All": (4, 2, 1, 30_000, 3, 33.3, 11.3),
        "MRO": (3, 1, 0, 30_000, 3, 33.3, 11.3),
    }
    expected = [
        (category, period, *kpis[category])
        for category in kpis
        for period in ("2025", "2025-01", "All")
    ]
    assert report("order_kpis_by_filter", purchase_orders=rows) == expected


def test_top_sla_breaches_breaks_ties_by_id_and_includes_zero_counts(report):
    rows = [
        order(supplier_id="S3", took=11),
        order(supplier_id="S2", took=11, status="Cancelled"),
    ]
    rows += [
        order(),
        order(promised=None),
        order(supplier_id="S4", took=None),
        order(supplier_id=None, took=11),
    ]
    actual = report("top_sla_breaches", suppliers=[supplier()], purchase_orders=rows)
    assert actual == [
        (1, "S2", None, 1),
        (2, "S3", None, 1),
        (3, "S1", "Name of S1", 0),
    ]


def test_seasonal_lead_time_includes_negative_times(report):
    peak_orders = [
        order(placed=date(2021, 7, 1), took=20),
        order(placed=date(2025, 9, 30), took=-2),
    ]
    rows = [
        *peak_orders,
        order(took=4),
        order(category="Tools"),
        order(category=None),
        order(status="Pending"),
    ]
    actual = report("seasonal_lead_time", purchase_orders=rows)
    assert actual == [("MRO", 2, 9, 1, 4, 5), ("Tools", 0, None, 1, 10, None)]


def test_lead_time_quantiles_are_observed_values(report):
    rows = [order(took=days) for days in (-1, 0, 1, 2, 3, 4)] + [
        order(placed=date(2025, 2, 1), took=50)
    ]
    assert report(
        "approx_lead_time_quantiles", purchase_orders=[*rows, order(category=None)]
    ) == [
        ("MRO", "2025-01", 4, 1, 2, 3, 4),
        ("MRO", "2025-02", 1, 50, 50, 50, 50),
        ("MRO", "All", 5, 2, 3, 4, 50),
    ]


def test_defect_vs_delay_filters_by_order_date(report):
    future_inspection = {"rate": None, "inspection_date": date(2030, 1, 1)}
    rows_by_table = build_inspection_tables(
        ({"took": 7}, future_inspection),
        ({"promised": None}, {}),
        ({"placed": date(2022, 12, 31)}, {}),
    )
    assert report("defect_vs_delay", **rows_by_table) == [
        ("I0", "P0", "S1", "MRO", 100, date(2030, 1, 1), None, -3)
    ]


def test_inspection_result_mix_is_case_sensitive(report):
    rows_by_table = build_inspection_tables(
        *(
            ({}, {"inspection_result": result})
            for result in ("Pass", "Pass", "Fail", "fail", None)
        )
    )
    assert report("inspection_result_mix", **rows_by_table) == [
        ("Fail", 1, 25),
        ("Pass", 2, 50),
        ("fail", 1, 25),
    ]


def test_rejection_rate_counts_only_exact_fail_matches(report):
    cases = [
        ("S1", "Fail"),
        ("S1", "fail"),
        ("S1", None),
        ("S1", "Pass"),
        ("S2", "Pass"),
        (None, "Fail"),
    ]
    rows_by_table = build_inspection_tables(
        *(
            ({"supplier_id": supplier_id}, {"inspection_result": result})
            for supplier_id, result in cases
        )
    )
    assert report("supplier_rejection_rate", **rows_by_table) == [
        ("S1", 4, 1, 25),
        ("S2", 1, 0, 0),
    ]


def test_defect_by_category_splits_on_time_and_late_at_promised_date(report):
    cases = [
        ("MRO", 9, 1),
        ("MRO", 10, 3),
        ("MRO", 11, 2),
        ("MRO", 30, None),
        ("Tools", 10, 4),
        ("Tools", 10, 6),
    ]
    cases.append((None, 9, 1))
    rows_by_table = build_inspection_tables(
        *(
            ({"category": category, "took": days}, {"rate": rate})
            for category, days, rate in cases
        )
    )
    assert report("defect_by_category", **rows_by_table) == [
        ("MRO", 3, 2, 2, 2, approx(0.5)),
        ("Tools", 2, 5, None, 5, None),
    ]


def test_channel_response_times_use_only_resolved_contacts(report):
    rows = [
        *[contact(2)] * 2,
        contact(5),
        contact(None),
        contact(9, channel="Call", resolved="No"),
    ]
    rows.append(contact(channel=None))
    assert report("channel_mix", communications=rows) == [
        ("Call", 1, 25, None),
        ("Email", 3, 75, 3.5),
    ]


def test_null_contract_value_counts_as_zero(report):
    cases = [("Active", 0.1), ("Active", 0.2), ("active", None), (None, 7)]
    rows = [
        contract(f"C{n}", None, None, renewal_status=case[0], value_inr=case[1])
        for n, case in enumerate(cases)
    ]
    assert report("renewal_status_mix", contracts=rows) == [
        ("Active", 2, 0.3),
        ("active", 1, 0),
    ]


def test_risk_quartiles_are_interpolated(spark):
    scores = [("Low", 10), ("High", 20), ("High", 20), ("High", 50)]
    result_df = scorecard.risk_profile(
        create_df(
            spark,
            RISK_SCORES,
            [{"risk_label": label, "risk_score": score} for label, score in scores],
        )
    )
    assert values(result_df, *result_df.columns) == [
        ("All", 4, 25, approx(math.sqrt(300)), 10, 17.5, 20, 27.5, 50),
        ("High", 3, 30, approx(math.sqrt(300)), 20, 20, 20, 35, 50),
        ("Low", 1, 10, None, 10, 10, 10, 10, 10),
    ]


def test_category_without_suppliers_uses_default_benchmark(spark):
    cases = [("MRO", 100, 1), ("MRO", 50, 3), ("Tools", 10, 30), (None, 0, 0)]
    rows = [
        dict(zip(("category", "on_time_rate", "avg_defect_rate"), case, strict=True))
        for case in cases
    ]
    result_df = scorecard.category_benchmark(
        create_df(spark, RISK_SCORES, [{"supplier_id": "S", **row} for row in rows])
    )
    default_rows = [
        (category, 0, 70, 70)
        for category in ("Raw Materials", "Packaging", "Electronics", "Logistics")
    ]
    expected = sorted([*default_rows, ("MRO", 2, 75, 90), ("Tools", 1, 10, 0)])
    assert values(result_df, *result_df.columns) == [
        (*row, 60, 65, 90) for row in expected
    ]


def test_kpi_sheet_for_suppliers_with_and_without_history(report):
    """S1 has a risk score of 100 - (15 + 24 + 19 + 16) = 26; S2 uses the feature defaults and scores 26.9."""
    kpi_sheet = report(
        "supplier_kpi_sheet",
        suppliers=[supplier(), supplier("S2"), supplier("S3", is_active=0)],
        purchase_orders=[
            order("P1", took=8),
            order(took=12, unit_price=130),
            order(took=None, status="Pending"),
        ],
        goods_receipts=[receipt("R1", "P1", received_quantity=80)] * 2,
        quality_inspections=[
            inspection("I1", "R1", 2),
            inspection("I2", "R1", 6, inspection_result="Fail"),
        ],
        communications=[contact(10), contact(None, resolved="No")],
        contracts=[
            contract(f"C{days}", DEFAULT_ORDER_DATE, add_days(TODAY, days))
            for days in (-1, 0, 30, 31)
        ],
    )
    assert kpi_sheet == [
        ("S1", 50, 10, approx(math.sqrt(8)), 50, 73.4, approx(10), 10, 1, 80, 2, 1, 1),
        ("S2", 50, 15, 5, None, 72.7, None, 24, 0, 90, 0, 0, 0),
    ]


def test_penalties_are_aggregated_by_delivery_quarter(report):
    cases = [(14, 5, 1000), (17, 6, 1000), (15, None, None), (90, 1, 100)]
    rows_by_table = build_inspection_tables(
        *(
            ({"took": days, "total_value": value}, {"rate": rate})
            for days, rate, value in cases
        )
    )
    assert report(
        "contract_penalties",
        contracts=[contract("C1", DEFAULT_ORDER_DATE, DEFAULT_ORDER_DATE)],
        **rows_by_table,
    ) == [
        ("C1", date(2025, 1, 1), "S1", 3, 2000, 2, 4, 60, 1, 50),
        ("C1", date(2025, 4, 1), "S1", 1, 100, 1, 76, 152, 0, 0),
    ]


def test_alternative_suppliers_breaks_ties_by_order_count_then_id(report):
    pending_orders = [
        order(took=None, status="Pending", material_name=name)
        for name in ("Bolt", "Bolt", "Nut")
    ]
    prices = [("S2", None), ("S3", 8), ("S4", 9), ("S5", 10), ("S5", 20)]
    actual = report(
        "alternative_suppliers",
        suppliers=[supplier(f"S{n}") for n in range(1, 6)],
        purchase_orders=pending_orders
        + [
            order(supplier_id=supplier_id, unit_price=price)
            for supplier_id, price in prices
        ],
    )
    assert actual == [
        ("S1", "Bolt", 1, 2, 26.9, "S5", 11.9, 2, 15),
        ("S1", "Bolt", 2, 2, 26.9, "S2", 11.9, 1, None),
        ("S1", "Bolt", 3, 2, 26.9, "S3", 11.9, 1, 8),
        ("S1", "Nut", 0, 1, 26.9, None, None, None, None),
    ]


def test_wide_heatmap_pivots_months_to_columns(spark, tmp_path):
    rows_by_table = build_inspection_tables(
        ({}, {"rate": 2}),
        ({"supplier_id": "S2"}, {"rate": 7, "inspection_date": date(2025, 3, 1)}),
    )
    rows_by_table["suppliers"] = [supplier(name="Good"), supplier("S2", name="Bad")]
    data_dir = append_parquet_files(
        tmp_path, {spec: rows_by_table.get(spec.name, ()) for spec in BASE_TABLES}
    )
    wide_df = COMMANDS_BY_NAME["defect_heatmap"](spark, data_dir, wide=True)
    assert wide_df.columns == ["name", "overall_defect_rate", "2025-01", "2025-03"]
    assert wide_df.collect() == [("Bad", 7, 0, 7), ("Good", 2, 2, 0)]
