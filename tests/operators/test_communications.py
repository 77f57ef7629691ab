"""Tests for communication response metrics against hand-computed results."""

from provendor.operators import communications
from provendor.operators.filters import filter_communications
from provendor.operators.totals import build_contact_measures
from provendor.sources.schemas import COMMUNICATIONS
from tests.support.rows import (
    DEFAULT_ORDER_DATE,
    TODAY,
    add_days,
    contact,
    create_df,
    tables,
    values,
)


def test_date_filter_includes_both_bounds(spark):
    rows = [
        contact(days, comm_date=add_days(DEFAULT_ORDER_DATE, days)) for days in range(4)
    ] + [contact(9, resolved="No")]
    filtered_df = filter_communications(
        create_df(spark, COMMUNICATIONS, rows),
        DEFAULT_ORDER_DATE,
        add_days(DEFAULT_ORDER_DATE, 2),
        resolved_only=True,
    )
    assert values(filtered_df, "response_time_hours") == [0, 1, 2]


def test_resolved_contact_with_null_response_time_misses_sla(spark):
    rows = [contact(24)] * 3 + [contact(24.1), contact(None), contact(1, resolved="No")]
    measures_df = build_contact_measures(create_df(spark, COMMUNICATIONS, rows))
    assert tuple(communications.response_sla(measures_df).first()) == (
        3,
        1,
        33.3,
        -56.7,
        "red",
    )


def test_slowest_responders_breaks_ties_by_supplier_id(spark):
    response_hours = {
        "S1": (0.2,),
        "S2": (0.1, 0.2, 0.3),
        "S3": (0.2,),
        "S4": (23.9, 24.1),
    }
    data = tables(
        spark,
        communications=[
            contact(hours, supplier_id=supplier_id)
            for supplier_id in response_hours
            for hours in response_hours[supplier_id]
        ],
    )
    slowest_df = communications.slowest_responders(
        build_contact_measures(data.communications), data.suppliers
    )
    assert [row[1] for row in values(slowest_df, "place", "supplier_id")] == [
        "S4",
        "S1",
        "S2",
        "S3",
    ]
    assert not any(values(slowest_df, "over_sla"))


def test_unresolved_contact_is_stale_at_three_days_old(spark):
    priority_by_age = {2: "Critical", 3: "High", 10: "Low", None: "High"}
    rows = [
        contact(
            comm_date=age and add_days(TODAY, -age), priority=priority, resolved="No"
        )
        for age, priority in priority_by_age.items()
    ]
    stale_df = communications.stale_communications(
        create_df(spark, COMMUNICATIONS, [*rows, *rows, contact()]), TODAY
    )
    assert tuple(stale_df.first()) == ("S1", 2, 1, 10)
