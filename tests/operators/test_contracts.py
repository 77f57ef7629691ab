"""Tests for contract expiry and coverage against hand-computed results and a brute-force daily search."""

import random
from datetime import date

from provendor.operators import contracts
from provendor.sources.schemas import CONTRACTS
from tests.support.rows import (
    DEFAULT_ORDER_DATE,
    TODAY,
    add_days,
    contract,
    create_df,
    inspection,
    index_by_key,
    order,
    receipt,
    tables,
    values,
)


def relative_contract(contract_id, start_offset, end_offset, **overrides):
    """Build a contract row with start and end dates given as day offsets from ``TODAY``."""
    return contract(
        contract_id,
        add_days(TODAY, start_offset),
        add_days(TODAY, end_offset),
        **overrides,
    )


def test_contract_ending_today_is_urgent_but_not_flagged_expiring_soon(spark):
    data = tables(
        spark,
        contracts=[
            relative_contract(f"C{days}", -100, days)
            for days in (91, 90, 31, 30, 0, -1)
        ],
    )
    timeline_df = contracts.contract_timeline(data.contracts, data.suppliers, TODAY)
    assert values(timeline_df.filter("expiring_soon"), "place", "days_to_expiry") == [
        (3, 30)
    ]
    alerts_df = contracts.expiring_contracts(data.contracts, data.suppliers, TODAY)
    assert index_by_key(alerts_df, "days_left", "is_urgent") == {
        0: True,
        30: True,
        31: False,
        90: False,
    }


def test_lapses_handle_nested_and_adjacent_contracts(spark):
    contiguous_contracts = [
        relative_contract("A", -100, -50),
        relative_contract("inside", -90, -80),
        relative_contract("adjoining", -49, -40),
    ]
    contract_rows = [
        *contiguous_contracts,
        relative_contract("B", -30, -10),
        relative_contract("future", 5, 9),
    ]
    orders = [
        order(placed=add_days(TODAY, days))
        for days in (-200, -70, -40, -39, -31, -30, 1)
    ]
    data = tables(
        spark,
        contracts=[*contract_rows, relative_contract("backwards", -5, -6)],
        purchase_orders=orders,
    )
    lapses_df = contracts.contract_lapses(data.contracts, data.orders, TODAY)
    assert values(lapses_df, *lapses_df.columns[1:]) == [
        (add_days(TODAY, -39), add_days(TODAY, -31), 9, 2, 20_000),
        (add_days(TODAY, -9), TODAY, 10, 0, 0),
    ]


def test_renewal_exposure_excludes_coverage_that_continues_or_resumes(spark):
    renewed_contracts = [
        relative_contract("C", -9, 10, supplier_id="S2"),
        relative_contract("D", 11, 91, supplier_id="S2"),
    ]
    renewed_contracts += [
        relative_contract("E", -9, 10, supplier_id="S3"),
        relative_contract("after a gap", 12, 700, supplier_id="S3"),
    ]
    contract_rows = [
        relative_contract("A", -9, 10),
        relative_contract("B", 11, 90),
        *renewed_contracts,
    ]
    recent_orders = [
        order(placed=add_days(TODAY, -364), status=status)
        for status in ("Pending", "Delivered", "Cancelled")
    ]
    data = tables(
        spark,
        contracts=contract_rows,
        purchase_orders=[*recent_orders, order(placed=add_days(TODAY, -365))],
    )
    exposure_df = contracts.renewal_exposure(
        data.contracts, data.orders, data.suppliers, TODAY
    )
    assert index_by_key(
        exposure_df, "supplier_id", "days_left", "open_orders", "yearly_spend"
    ) == {"S1": (90, 1, 20_000)}


def test_resolved_contract_periods_match_brute_force_search(spark):
    randrange = random.Random(7).randrange
    start_offsets = [randrange(0, 200, 10) for _ in range(150)]
    contract_rows = [
        relative_contract(
            f"C{n}", start, start + randrange(-2, 40), supplier_id=f"S{randrange(4)}"
        )
        for n, start in enumerate(start_offsets)
    ]
    expected = {}
    for row in sorted(
        contract_rows, key=lambda row: (TODAY - row["start_date"], row["contract_id"])
    ):
        for day in range(
            row["start_date"].toordinal(), row["end_date"].toordinal() + 1
        ):
            expected.setdefault((row["supplier_id"], day), row["contract_id"])
    actual = [
        ((period.supplier_id, day), period.contract.contract_id)
        for period in contracts.resolve_contract_periods(
            create_df(spark, CONTRACTS, contract_rows)
        ).collect()
        for day in range(period.first_day.toordinal(), period.last_day.toordinal() + 1)
    ]
    assert sorted(actual) == sorted(expected.items())


def test_sla_compliance_applies_limits_of_open_ended_contract(spark):
    data = tables(
        spark,
        contracts=[contract("C1", DEFAULT_ORDER_DATE, date.max)],
        purchase_orders=[
            order("at limit", took=14),
            order("beyond", took=15),
            order("before", add_days(DEFAULT_ORDER_DATE, -1)),
        ],
        goods_receipts=[
            receipt("R1", "at limit"),
            receipt("R2", "beyond"),
            receipt("R3", "beyond"),
        ],
        quality_inspections=[
            inspection("I1", "R1", 5),
            inspection("I2", "R2", 1),
            inspection("I3", "R3", 5.1),
        ],
    )
    compliance_df = contracts.contract_sla_compliance(
        data.contracts, data.orders, data.receipts, data.inspections
    )
    assert index_by_key(
        compliance_df, "po_id", "contract_id", "lead_time_breach", "defect_breach"
    ) == {
        "at limit": ("C1", False, False),
        "beyond": ("C1", True, True),
        "before": (None, None, None),
    }
