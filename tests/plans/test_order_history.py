"""Tests for the persisted order change history."""

from datetime import datetime

import pytest

from provendor.operators import order_history
from provendor.operators.order_history import build_initial_states, restated
from provendor.plans.jobs.order_changes import (
    HistoryStore,
    order_change_history,
    orders_as_of,
)
from provendor.sources import upserts
from provendor.sources.schemas import ORDER_UPDATES, ORDERS
from tests.support.compare import assert_same_rows, run_sql_definition
from tests.support.plans import count_rows_shuffled
from tests.support.rows import create_df, index_by_key, order, update, values
from tests.support.scratch import new_scratch
from tests.support.stops import stopped_at


def test_late_update_turns_noop_update_into_version(spark, out):
    store = HistoryStore(spark, out)
    store.start_from(create_df(spark, ORDERS, [order("P1")]))
    store.apply(
        create_df(
            spark, ORDER_UPDATES, [update(1, 30, "P1"), update(2, 20, "P2", quantity=7)]
        )
    )
    assert values(store.versions(), "po_id", "version", "update_id") == [
        ("P1", 1, None),
        ("P2", 1, 2),
    ]
    late_updates = [
        update(3, 10, "P1", unit=None),
        update(4, 10, "P1", unit=None, quantity=5),
    ]
    store.apply(create_df(spark, ORDER_UPDATES, late_updates))
    actual = values(
        store.versions().filter("po_id = 'P1'"),
        "version",
        "update_id",
        "changed_columns",
    )
    assert actual == [(1, None, None), (2, 4, "quantity,unit"), (3, 1, "quantity,unit")]
    for minute, expected in {
        9: {"P1": 100},
        10: {"P1": 5},
        30: {"P1": 100, "P2": 7},
    }.items():
        assert (
            index_by_key(
                orders_as_of(spark, out, datetime(2026, 4, 10, 0, minute)),
                "po_id",
                "quantity",
            )
            == expected
        )


def test_history_is_unaffected_by_batch_order_and_interruption(
    spark, messy_rows, messy_dir, out
):
    store = HistoryStore(spark, out)
    updates = messy_rows[ORDER_UPDATES]
    store.start_from(create_df(spark, ORDERS, messy_rows[ORDERS]))
    with new_scratch(spark) as remaining_scratch:
        store.apply(create_df(spark, ORDER_UPDATES, updates[1::2]))
        with stopped_at(upserts, "write_document"):
            store.apply(create_df(spark, ORDER_UPDATES, updates[::2]))
        store.apply(create_df(spark, ORDER_UPDATES, updates[::2] + updates[::3]))
    assert not remaining_scratch
    assert_same_rows(
        store.versions(), run_sql_definition("order_change_history", messy_dir)
    )
    latest = store.versions().filter("valid_to IS NULL").select(*ORDERS.columns)
    assert_same_rows(
        latest,
        run_sql_definition("merge_order_updates", messy_dir).select(
            list(ORDERS.columns)
        ),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_versioning_long_history_shuffles_states_four_times(spark):
    num_updates, actual = 9000, []
    initial_states = build_initial_states(create_df(spark, ORDERS, []))
    updates = create_df(
        spark,
        ORDER_UPDATES,
        [update(n, n, "P1", quantity=n // 3) for n in range(num_updates)],
    )
    rows_shuffled = count_rows_shuffled(
        spark,
        lambda: actual.extend(
            values(restated(initial_states, updates), "update_id", "version")
        ),
    )
    assert actual == [(n, None if n % 3 else n // 3 + 1) for n in range(num_updates)]
    assert rows_shuffled // num_updates == 4


def test_block_boundaries_do_not_affect_history(spark, monkeypatch, messy_dir):
    monkeypatch.setattr(order_history, "_BLOCK_ROWS", 2)
    assert_same_rows(
        order_change_history(spark, messy_dir),
        run_sql_definition("order_change_history", messy_dir),
    )


@pytest.mark.parametrize("block_rows", [1, 100])
def test_null_timestamp_sorts_first_and_null_order_id_is_dropped(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(order_history, "_BLOCK_ROWS", block_rows)
    null_timestamp = update(1, 0, "P1", quantity=1) | {"changed_at": None}
    null_key = update(2, 5, "P1") | {"po_id": None}
    updates = [
        null_timestamp,
        null_key,
        update(3, 10, "P1"),
        *[update(4, 20, "P1", unit=None)] * 2,
    ]
    states = restated(
        build_initial_states(create_df(spark, ORDERS, [order("P1")] * 2)),
        create_df(spark, ORDER_UPDATES, updates),
    )
    states = states.selectExpr("*", "minute(valid_to) AS until")
    assert values(states, "version", "update_id", "until", "changed_columns") == [
        (None, 3, None, ""),
        (1, 1, None, None),
        (2, None, 20, "quantity"),
        (3, 4, None, "unit"),
    ]
