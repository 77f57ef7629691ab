"""Test that small batches scan only a fraction of the stored tables."""

import pytest

from provendor.catalog import COMMANDS_BY_NAME
from provendor.operators.updates import (
    with_update_metadata,
    get_effective_changes,
    get_latest_updates,
)
from provendor.plans.jobs.order_changes import OrderStore
from provendor.sources.schemas import (
    COMMUNICATIONS,
    INSPECTIONS,
    ORDER_UPDATES,
    ORDERS,
    RECEIPTS,
    SUPPLIERS,
)
from provendor.sources.scratch import stage
from provendor.sources.tables import read_table
from provendor.streaming.anomalies import stream_anomaly_scoring
from tests.support.plans import count_rows_read
from tests.support.rows import (
    inspection,
    order,
    receipt,
    supplier,
    update,
    values,
    append_parquet_files,
)
from tests.support.session import get_sample_data_dir

NUM_ORDERS = 30_000


@pytest.mark.parametrize(
    "name",
    [
        "stream_order_upsert",
        "stream_delivery_kpis",
        "stream_anomaly_scoring",
        "incremental_risk_refresh",
    ],
)
def test_single_new_row_does_not_trigger_full_scan(spark, tmp_path, out, name):
    keys = [f"{n:05d}" for n in range(NUM_ORDERS)]
    rows = {
        SUPPLIERS: [supplier(f"S{key}") for key in keys],
        ORDERS: [order(f"P{key}", supplier_id=f"S{key}") for key in keys],
        RECEIPTS: [receipt(f"R{key}", f"P{key}") for key in keys],
        INSPECTIONS: [inspection(f"I{key}", f"R{key}") for key in keys],
        COMMUNICATIONS: [],
        ORDER_UPDATES: [
            update(int(key), 1, f"P{key}", supplier_id=f"S{key}") for key in keys[::3]
        ],
    }
    data_dir = append_parquet_files(tmp_path / "data", rows)
    COMMANDS_BY_NAME[name](spark, data_dir, out)
    if name == "stream_anomaly_scoring":
        append_parquet_files(
            tmp_path / "data", {INSPECTIONS: [inspection("new", "R12345")]}
        )
    else:
        append_parquet_files(
            tmp_path / "data",
            {
                ORDER_UPDATES: [
                    update(NUM_ORDERS, 2, "P12345", supplier_id="S12345", took=20)
                ]
            },
        )
    assert (
        0
        < count_rows_read(spark, lambda: COMMANDS_BY_NAME[name](spark, data_dir, out))
        < NUM_ORDERS / 5
    )


def test_batch_of_2000_updates_scans_under_a_quarter_of_orders(spark, out):
    orders, updates = (
        read_table(spark, get_sample_data_dir("sf0.1"), spec)
        for spec in (ORDERS, ORDER_UPDATES)
    )
    batch = stage(updates.orderBy("update_id").limit(2000))
    store = OrderStore(spark, out)
    store.start_from(orders)
    assert 0 < count_rows_read(spark, lambda: store.apply(batch)) < orders.count() / 4
    unpruned = get_effective_changes(
        with_update_metadata(orders), get_latest_updates(batch)
    )
    changed = store.read().filter("last_update_id IS NOT NULL")
    assert values(changed, *changed.columns) == values(unpruned, *changed.columns)


def test_joins_new_receipts_orders_and_suppliers_without_full_scan(
    spark, tmp_path, out
):
    def append_batch(keys):
        rows = {
            SUPPLIERS: [supplier(f"S{key}") for key in keys],
            ORDERS: [order(f"P{key}", supplier_id=f"S{key}") for key in keys],
            RECEIPTS: [receipt(f"R{key}", f"P{key}") for key in keys],
            INSPECTIONS: [inspection(f"I{key}", f"R{key}") for key in keys],
        }
        return append_parquet_files(tmp_path / "data", rows)

    append_parquet_files(
        tmp_path / "data", {INSPECTIONS: [inspection("Iearly", "Rnew")]}
    )
    stream_anomaly_scoring(spark, append_batch(range(NUM_ORDERS)), out)
    assert (
        0
        < count_rows_read(
            spark, lambda: stream_anomaly_scoring(spark, append_batch(["new"]), out)
        )
        < NUM_ORDERS / 50
    )
    scored = stream_anomaly_scoring(spark, str(tmp_path / "data"), out)
    assert values(scored.filter("supplier_id = 'Snew'"), "inspection_id") == [
        "Iearly",
        "Inew",
    ]
    assert scored.count() == NUM_ORDERS + 2
