"""Tests for the jobs that load, publish and update stored tables."""

import csv
from pathlib import Path

import pytest

from provendor.operators.risk import SCORE_COLUMNS, build_supplier_profiles
from provendor.plans.jobs import publishing
from provendor.plans.jobs.order_changes import OrderStore, merge_order_updates
from provendor.plans.jobs.risk_refresh import STORED_SCORES, incremental_risk_refresh
from provendor.plans.reports import checks
from provendor.sources import schemas
from provendor.sources.schemas import (
    BASE_TABLES,
    EXPORT_LINES,
    ORDER_UPDATES,
    ORDERS,
    SUPPLIERS,
)
from provendor.sources.tables import Tables, read_table
from provendor.sources.upserts import UpsertTable
from provendor.sources.versions import require_current_version, find_current_version
from tests.support.compare import assert_same_rows, run_sql_definition
from tests.support.rows import (
    make_export_lines,
    create_df,
    inspection,
    index_by_key,
    order,
    receipt,
    supplier,
    update,
    values,
    append_parquet_files,
)
from tests.support.stops import stopped_at


def test_publish_retry_writes_complete_tables_readable_by_other_tools(
    spark, messy_dir, messy_rows, out
):
    with stopped_at(publishing, "write_csv", lambda _, path: "contracts" in path):
        publishing.publish_base_tables(spark, messy_dir, out)
    assert find_current_version(spark, out) is None
    publishing.publish_base_tables(spark, messy_dir, out)
    for spec in BASE_TABLES:
        assert_same_rows(
            read_table(spark, out, spec), read_table(spark, messy_dir, spec)
        )
    violations = publishing.published_violations(spark, out)
    for rule, check in {
        "null_violations": "check_required_values",
        "domain_violations": "check_value_domains",
    }.items():
        actual = violations.filter(violations.rule == rule).drop("rule")
        assert_same_rows(
            actual, run_sql_definition(check, messy_dir).select(actual.columns)
        )
    subjects = []
    for path in Path(require_current_version(spark, out)).glob(
        "communications.csv/*.csv"
    ):
        with path.open(encoding="utf-8", newline="") as file:
            subjects += [row["subject"] for row in csv.DictReader(file)]
    assert sorted(subjects) == sorted(
        row["subject"] or "" for row in messy_rows[schemas.COMMUNICATIONS]
    )


def test_copy_that_differs_from_source_is_not_published(
    spark, small_dir, out, monkeypatch
):
    write_csv = publishing.write_csv
    monkeypatch.setattr(
        publishing,
        "write_csv",
        lambda df, path: write_csv(df.replace("Net30", "Net60"), path),
    )
    with pytest.raises(RuntimeError, match="differs from its source"):
        publishing.publish_base_tables(spark, small_dir, out)
    assert find_current_version(spark, out) is None


@pytest.mark.parametrize(
    ("rule", "offender"),
    [("required", "R1"), ("domains", "R2"), ("keys", "R3"), ("links", "R4")],
)
def test_offending_rows_returns_rule_violations(spark, tmp_path, rule, offender):
    receipts = [
        receipt("R0", "P1"),
        receipt("R1", None),
        receipt("R2", "P1", condition="ok"),
        receipt("R4", "P2"),
    ]
    data_dir = append_parquet_files(
        tmp_path,
        {ORDERS: [order("P1")], schemas.RECEIPTS: receipts + [receipt("R3", "P1")] * 2},
    )
    assert values(
        checks.offending_rows(spark, data_dir, rule, "goods_receipts"), "receipt_id"
    ) == [offender]


def test_merge_is_idempotent_and_independent_of_batching(
    spark, messy_dir, messy_rows, out
):
    store = OrderStore(spark, out)
    updates = messy_rows[ORDER_UPDATES]
    store.start_from(read_table(spark, messy_dir, ORDERS))
    for batch in (updates[2::3], updates[::3], updates[2::3]):
        store.apply(create_df(spark, ORDER_UPDATES, batch))
    for _ in range(2):
        assert_same_rows(
            merge_order_updates(spark, messy_dir, out),
            run_sql_definition("merge_order_updates", messy_dir),
        )


def test_reassigned_order_attributes_inspections_to_new_supplier(spark, tmp_path, out):
    rows = {
        SUPPLIERS: [supplier(), supplier("S2"), supplier("S3")],
        ORDERS: [order("P1"), order("P2", supplier_id="S3")],
        schemas.RECEIPTS: [receipt("R1", "P1")],
        schemas.INSPECTIONS: [inspection("I1", "R1", 2)],
        schemas.COMMUNICATIONS: [],
        ORDER_UPDATES: [
            update(1, 5, "P1", supplier_id="S2"),
            update(2, 4, "P1", supplier_id="S3"),
        ],
    }

    def append_and_refresh(new_rows):
        score_changes = incremental_risk_refresh(
            spark, append_parquet_files(tmp_path, new_rows), out
        )
        return index_by_key(score_changes, "supplier_id", "old_score", "new_score")

    assert append_and_refresh(rows) == {"S1": (5.4, 26.9), "S2": (26.9, 5.4)}
    reassignment = update(3, 6, "P1", supplier_id="S3")
    assert append_and_refresh({ORDER_UPDATES: [reassignment]}) == {
        "S1": (5.4, 26.9),
        "S3": (11.9, 5.4),
    }
    assert len(list(Path(out).glob("*/baseline/v*"))) == 1
    assert append_and_refresh({schemas.INSPECTIONS: [inspection("I2", "R1", 4)]}) == {
        "S1": (6.9, 26.9),
        "S3": (11.9, 6.9),
    }


def test_incremental_refresh_matches_full_recompute_after_interruption(
    spark, messy_dir, out
):
    merged = merge_order_updates(spark, messy_dir)
    source_tables = Tables.read(spark, messy_dir)
    expected = build_supplier_profiles(
        Tables(lambda spec: merged if spec is ORDERS else source_tables[spec])
    ).select(*SCORE_COLUMNS)
    for table_cls in (OrderStore, UpsertTable):
        with stopped_at(
            UpsertTable,
            "upsert",
            lambda table, _, table_cls=table_cls: type(table) is table_cls,
        ):
            incremental_risk_refresh(spark, messy_dir, out)
    for _ in range(2):
        incremental_risk_refresh(spark, messy_dir, out)
        assert_same_rows(
            UpsertTable(spark, f"{out}/risk_refresh", STORED_SCORES).read(), expected
        )
