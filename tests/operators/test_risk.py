"""Tests for risk scores and scorecards against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import desc, lit

from provendor.operators import risk_updates, scorecard
from provendor.operators.risk import (
    FEATURE_DEFAULTS,
    RiskPolicy,
    summarize_receipt_inspections,
    build_supplier_profiles,
    with_contract_compliance,
    with_risk_score,
)
from provendor.operators.risk_history import risk_at_month_ends
from provendor.sources.schemas import ORDERS, SUPPLIERS
from tests.support.rows import (
    DEFAULT_ORDER_DATE,
    TODAY,
    contract,
    create_df,
    inspection,
    index_by_key,
    order,
    receipt,
    supplier,
    tables,
    values,
)


def score_supplier(spark, policy=RiskPolicy(), **overrides):
    """Return the scored and labeled row for a supplier whose features are ideal except for ``overrides``."""
    ideal_features = {"on_time_rate": 100, "po_fulfillment_rate": 100}
    features = {
        name: lit({**ideal_features, **overrides}.get(name, 0)).cast("double")
        for name in FEATURE_DEFAULTS
    }
    return with_risk_score(spark.range(1).withColumns(features), policy).first()


@pytest.mark.parametrize(
    ("given", "label"),
    [
        ({"on_time_rate": 70, "avg_defect_rate": 10, "sla_breach_count": 5}, "Medium"),
        ({"on_time_rate": 69.99}, "High"),
        ({"avg_defect_rate": 10.01}, "High"),
        ({"sla_breach_count": 6}, "High"),
        ({"on_time_rate": 90}, "Medium"),
        ({"avg_defect_rate": 3}, "Medium"),
        (
            {"on_time_rate": 90.01, "avg_defect_rate": 2.99, "sla_breach_count": 1},
            "Low",
        ),
    ],
)
def test_label_thresholds(spark, given, label):
    assert score_supplier(spark, **given).risk_label == label


@pytest.mark.parametrize(
    ("given", "score"),
    [
        ({"avg_defect_rate": 30}, 45),
        ({"avg_defect_rate": 90}, 100),
        ({"avg_defect_rate": -2}, 0),
        ({"response_time_avg_hours": 900}, 20),
        ({"avg_defect_rate": 0.01}, 0.02),
        ({"avg_defect_rate": 0.03}, 0.04),
    ],
)
def test_scores_are_clipped_and_rounded_half_to_even(spark, given, score):
    assert score_supplier(spark, **given).risk_score == score


def test_weights_and_thresholds_are_configurable(spark):
    policy = RiskPolicy(1, 0, 0, 0, high_breaches_above=100)
    scored_row = score_supplier(
        spark,
        policy,
        on_time_rate=80,
        response_time_avg_hours=900,
        sla_breach_count=100,
    )
    assert (scored_row.risk_score, scored_row.risk_label) == (20, "Medium")


def test_supplier_without_history_uses_feature_defaults(spark):
    renewed_contract = contract(
        "C1", DEFAULT_ORDER_DATE, TODAY, renewal_status="Renewed"
    )
    data = tables(
        spark,
        suppliers=[supplier(), supplier("S2", is_active=0)],
        contracts=[renewed_contract],
    )
    profiles_df = build_supplier_profiles(data)
    (profile,) = with_contract_compliance(profiles_df, data.contracts).collect()
    assert {name: profile[name] for name in FEATURE_DEFAULTS} == FEATURE_DEFAULTS
    assert tuple(scorecard.supplier_scorecard(profiles_df).first())[-3:] == (
        0,
        26.9,
        "High",
    )
    assert tuple(scorecard.supplier_radar(profiles_df).first())[1:] == pytest.approx(
        (50, 75, 28, 76.9, 90)
    )
    assert scorecard.performance_ranking(profiles_df).first().performance_score == 72.7
    assert values(scorecard.supplier_quadrants(profiles_df), "quadrant", "spend") == [
        ("Delivery Risk", 100_000)
    ]


def test_fulfillment_is_clipped_per_receipt_for_score_and_uses_totals_for_radar(spark):
    data = tables(
        spark,
        suppliers=[supplier()],
        purchase_orders=[
            order("P1", quantity=100),
            order("P2", quantity=300, status="Cancelled"),
        ],
        goods_receipts=[
            receipt("R1", "P1", received_quantity=50),
            receipt("R2", "P2", received_quantity=330),
        ]
        * 2,
        quality_inspections=[
            inspection("I1", "R1", 1),
            inspection("I2", "R1", 2),
            inspection("I3", "R2", 6),
        ]
        * 2,
    )
    profile = build_supplier_profiles(data).first()
    assert (
        profile.po_fulfillment_rate,
        profile.avg_defect_rate,
        profile.lead_time_variance,
    ) == (75, 3, 0)
    assert (
        scorecard.supplier_radar(build_supplier_profiles(data)).first().fulfillment
        == 95
    )


def test_history_includes_each_event_from_the_month_it_occurs(spark):
    data = tables(
        spark,
        suppliers=[supplier()],
        purchase_orders=[order("P1", date(2025, 1, 22))],
        goods_receipts=[receipt("R1", "P1", received_date=None)],
        quality_inspections=[
            inspection("I1", "R1", 1, inspection_date=date(2025, 4, 30))
        ],
    )
    history_df = risk_at_month_ends(data, date(2025, 1, 15), date(2025, 4, 1))
    assert values(
        history_df, "month_end", "risk_score", "risk_label", "previous_label"
    ) == [
        (date(2025, 1, 31), 26.9, "High", None),
        (date(2025, 2, 28), 11.9, "Medium", "High"),
        (date(2025, 3, 31), 11.9, "Medium", "Medium"),
        (date(2025, 4, 30), 5.9, "Low", "Medium"),
    ]


def test_score_totals_distinguish_always_late_supplier_from_one_without_orders(spark):
    data = tables(
        spark,
        suppliers=[supplier(), supplier("S2")],
        purchase_orders=[order("P1", took=11, quantity=300)],
        goods_receipts=[receipt("R1", "P1")],
    )
    receipt_summary_df = summarize_receipt_inspections(data.receipts, data.inspections)
    totals_df = risk_updates.compute_score_totals(data, receipt_summary_df)
    reassigned_orders_df = create_df(
        spark, ORDERS, [order("P1", took=11, quantity=300, supplier_id="S2")]
    )
    updated_totals_df = risk_updates.apply_score_deltas(
        totals_df,
        risk_updates.compute_score_deltas(
            data.orders, reassigned_orders_df, receipt_summary_df
        ),
    )
    assert index_by_key(
        risk_updates.compute_scores_from_totals(totals_df), "supplier_id", "risk_score"
    ) == {"S1": 53.23, "S2": 26.9}
    assert index_by_key(
        risk_updates.compute_scores_from_totals(updated_totals_df),
        "supplier_id",
        "risk_score",
    ) == {"S1": 26.9, "S2": 53.23}


def test_open_orders_are_grouped_by_supplier_risk_label(spark):
    cases = [
        (TODAY, "S1"),
        (DEFAULT_ORDER_DATE, "S1"),
        (DEFAULT_ORDER_DATE, "unknown"),
        (DEFAULT_ORDER_DATE, None),
    ]
    rows = [
        order(
            placed=day, promised=0, took=None, status="Pending", supplier_id=supplier_id
        )
        for day, supplier_id in cases
    ]
    data = tables(spark, suppliers=[supplier()], purchase_orders=rows)
    result_df = scorecard.open_orders_by_risk(
        build_supplier_profiles(data), data.orders, TODAY
    )
    assert index_by_key(result_df, *result_df.columns) == {
        "High": (1, 2, 1, 20_000),
        "Inactive": (1, 2, 2, 20_000),
    }


@pytest.mark.parametrize(
    ("wanted", "found"),
    [
        (("S3", "Twin", "MRO"), ["S3"]),
        (("S9", "Twin", "Logistics"), ["S2"]),
        ((None, "Twin", "Packaging"), ["S1"]),
        ((None, "Nobody", "MRO"), []),
    ],
)
def test_find_supplier_matches_by_id_then_name_and_category_then_name(
    spark, wanted, found
):
    rows = [
        supplier("S1", name="Twin"),
        supplier("S2", name="Twin", category="Logistics"),
        supplier("S3"),
    ]
    assert (
        values(
            scorecard.find_supplier(create_df(spark, SUPPLIERS, rows), *wanted),
            "supplier_id",
        )
        == found
    )


def test_pagination_returns_each_matching_supplier_once(spark):
    suppliers_df = create_df(
        spark, SUPPLIERS, [supplier(f"S{n}", is_active=n % 3) for n in range(8)]
    )
    pages = [
        scorecard.get_scorecard_page(
            suppliers_df, "is_active > 0", [desc("is_active")], page, size=3
        )
        for page in (1, 2, 3)
    ]
    assert [
        values(page_df, "place", "supplier_id", "matching_rows") for page_df in pages
    ] == [
        [(1, "S2", 5), (2, "S5", 5), (3, "S1", 5)],
        [(4, "S4", 5), (5, "S7", 5)],
        [],
    ]
    with pytest.raises(ValueError, match="at least 1"):
        scorecard.get_scorecard_page(suppliers_df, "true", [], page=0)


def test_pagination_with_large_offset(spark):
    scores_df = spark.range(30_000).selectExpr("id AS supplier_id", "id % 2 AS score")
    page_df = scorecard.get_scorecard_page(
        scores_df, "true", [desc("score")], page=7501, size=2
    )
    assert values(page_df, "place", "supplier_id", "matching_rows") == [
        (15_001, 0, 30_000),
        (15_002, 2, 30_000),
    ]
