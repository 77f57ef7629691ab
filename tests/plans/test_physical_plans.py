"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from provendor.catalog import COMMANDS_BY_NAME, REPORTS_BY_CATEGORY
from provendor.plans.jobs.order_changes import OrderStore
from provendor.sources.schemas import ORDER_UPDATES, ORDERS
from tests.support.plans import get_physical_plan
from tests.support.rows import create_df, order, update

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def get_scanned_columns(plan):
    schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.mark.parametrize(
    "report", [report for reports in REPORTS_BY_CATEGORY.values() for report in reports]
)
def test_reports_avoid_python_udfs_cross_joins_and_unbounded_single_partitions(
    spark, small_dir, report
):
    plan = get_physical_plan(report(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\]|LocalLimit", exchange_child)


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(COMMANDS_BY_NAME["monthly_orders"](spark, small_dir))
    assert (
        "GreaterThanOrEqual(order_date,2023-01-01), LessThanOrEqual(order_date,2026-03-31)"
        in plan
    )
    assert get_scanned_columns(plan) == {"order_date", "total_value"}


def test_sql_parameter_filters_are_pushed_down(spark, small_dir):
    assert "EqualTo(category,Electronics)" in get_physical_plan(
        COMMANDS_BY_NAME["sql_filtered_orders"](spark, small_dir)
    )


def test_inspection_joins_scan_only_required_columns(spark, small_dir):
    plan = get_physical_plan(COMMANDS_BY_NAME["defect_histogram"](spark, small_dir))
    assert get_scanned_columns(plan) == {
        "inspection_id",
        "receipt_id",
        "po_id",
        "order_date",
        "defect_rate_pct",
    }


def test_risk_scores_prune_unused_columns(spark, small_dir):
    scanned = get_scanned_columns(
        get_physical_plan(COMMANDS_BY_NAME["supplier_risk_scores"](spark, small_dir))
    )
    assert not scanned & {
        "total_value",
        "unit_price",
        "order_date",
        "inspection_result",
        "remarks",
        "subject",
        "country",
    }


def test_upsert_scans_only_key_and_update_metadata(spark, out):
    store = OrderStore(spark, out)
    store.start_from(create_df(spark, ORDERS, [order("P1")]))
    changes = store.changes_in(
        create_df(spark, ORDER_UPDATES, [update(1, 1, "P1")])
    ).drop("previous")
    assert get_scanned_columns(get_physical_plan(changes)) == {
        "po_id",
        "last_update_id",
        "last_changed_at",
        "merge_action",
    }
