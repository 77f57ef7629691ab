"""Tests for how the risk history joins receipts and inspections, with and without skew on the receipt ID."""

from datetime import date

import pytest

from provendor.operators import risk_history
from tests.support.plans import count_rows_shuffled
from tests.support.rows import inspection, order, receipt, supplier, tables, values

pytestmark = pytest.mark.usefixtures("no_broadcasts")

NUM_ORDERS = 3000


def get_january_risk_scores(data):
    return values(
        risk_history.risk_at_month_ends(data, date(2025, 1, 1), date(2025, 1, 31)),
        "risk_score",
    )


@pytest.mark.parametrize(
    ("frequent", "shuffles"), [(None, 2), ("inspected", 3), ("resent", 3)]
)
def test_deduplication_adds_a_shuffle_only_when_receipt_ids_are_skewed(
    spark, frequent, shuffles
):
    receipts = [receipt(f"R{n}", "P1") for n in range(NUM_ORDERS)]
    inspected_receipt_ids = [
        "R0" if frequent == "inspected" and n % 5 == 0 else f"R{n}"
        for n in range(NUM_ORDERS)
    ]
    data = tables(
        spark,
        suppliers=[supplier()],
        purchase_orders=[order("P1")],
        goods_receipts=receipts
        + receipts[:1] * (NUM_ORDERS if frequent == "resent" else 1),
        quality_inspections=[
            inspection(f"I{n}", receipt_id)
            for n, receipt_id in enumerate(inspected_receipt_ids)
        ],
    )
    scores = []
    shuffled_row_count = count_rows_shuffled(
        spark, lambda: scores.extend(get_january_risk_scores(data))
    )
    assert scores == [3.9]
    assert shuffled_row_count // NUM_ORDERS == 2 * shuffles


@pytest.mark.parametrize("is_even", [True, False])
def test_both_join_strategies_handle_null_and_duplicate_ids_identically(
    spark, monkeypatch, is_even
):
    monkeypatch.setattr(risk_history, "_is_evenly_spread", lambda *_: is_even)
    duplicate_receipts = [receipt("R1", "P1")] * 2
    reused_id_receipts = [
        receipt("R2", "P1", received_quantity=quantity) for quantity in (40, 60)
    ]
    data = tables(
        spark,
        suppliers=[supplier()],
        purchase_orders=[order("P1"), order("P2"), order("P2")],
        goods_receipts=[
            *duplicate_receipts,
            *reused_id_receipts,
            receipt("R3", "P2"),
            receipt("R4", None),
            receipt(None, "P1"),
        ],
        quality_inspections=[
            *[inspection("I1", "R1", 1)] * 2,
            *[inspection(None, "R1", 3)] * 2,
            inspection("I2", "R2", 4),
            inspection("I3", "R3", None),
            inspection("I4", "R4", 50),
            inspection("I5", None, 50),
        ],
    )
    # The fulfillment rate is the mean of 100, 40, 60, 100 and 100; the defect rate is the mean of 1, 3, 4 and 4.
    assert get_january_risk_scores(data) == [10.9]
