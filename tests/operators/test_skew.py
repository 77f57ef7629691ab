"""Tests that joins and row numbering stay correct and evenly partitioned when a hot key holds a third of the rows."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from provendor.operators.joins import (
    join_inspections_to_orders,
    lookup,
    join_orders_to_periods,
    join_receipts_to_orders,
    optimize_skew_joins,
)
from provendor.operators.ranking import (
    exact_quantile,
    sort_into_range_partitions,
    with_row_number,
    with_running_sum,
)
from provendor.plans.reports.orders import sql_filtered_orders
from provendor.plans.scope import ALL_HISTORY
from tests.support.compare import assert_same_rows
from tests.support.plans import get_final_adaptive_plan, count_rows_shuffled
from tests.support.rows import DEFAULT_ORDER_DATE, values

pytestmark = pytest.mark.usefixtures("no_broadcasts")

ROWS = 30_000


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "16"})


def make_skewed_df(spark, key_col, skewed_col, frequent="'0'"):
    """Build a DataFrame with a unique ``key_col`` and the same ``skewed_col`` value in a third of the rows."""
    return spark.range(ROWS).selectExpr(
        f"string(id) AS {key_col}",
        f"if(id % 3 = 0, {frequent}, string(id)) AS {skewed_col}",
    )


def max_partition_fraction(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count")) / ROWS


@pytest.mark.parametrize(
    ("how", "frequent"),
    [("left", "'0'"), ("inner", "'0'"), ("left", "NULL"), ("left", "'none'")],
)
def test_lookup_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, how, frequent
):
    orders_df = make_skewed_df(spark, "po_id", "supplier_id", frequent)
    suppliers_df = spark.range(ROWS - 100).selectExpr(
        "string(id) AS supplier_id", "id AS detail"
    )
    joined_df = lookup(orders_df, suppliers_df, how)
    assert_same_rows(joined_df, orders_df.join(suppliers_df, "supplier_id", how))
    assert max_partition_fraction(joined_df) < 0.1


@pytest.fixture
def small_skew_limits(configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_period_join_spreads_hot_key_within_one_date_bucket(spark, how):
    orders_df = make_skewed_df(spark, "po_id", "supplier_id").withColumn(
        "order_date", lit(DEFAULT_ORDER_DATE)
    )
    period_bounds = dict.fromkeys(["first_day", "last_day"], lit(DEFAULT_ORDER_DATE))
    periods_df = (
        spark.range(ROWS)
        .selectExpr("string(id) AS supplier_id")
        .withColumns(period_bounds)
    )
    joined_df = join_orders_to_periods(orders_df, periods_df, how)
    assert joined_df.filter("first_day = order_date").count() == ROWS
    assert max_partition_fraction(joined_df) < 0.1


@pytest.mark.usefixtures("small_skew_limits")
def test_sql_filtered_orders_uses_aqe_skew_join_for_hot_supplier_key(spark, out):
    make_skewed_df(spark, "po_id", "supplier_id").write.parquet(
        f"{out}/purchase_orders.parquet"
    )
    make_skewed_df(spark, "supplier_id", "name").write.parquet(
        f"{out}/suppliers.parquet"
    )
    result_df = sql_filtered_orders(spark, out, ALL_HISTORY)
    assert result_df.toArrow().num_rows == ROWS
    assert "skew=true" in get_final_adaptive_plan(result_df)


@pytest.mark.parametrize(
    ("size", "share"), [(1, 0.95), (ROWS, 0), (ROWS, 0.2), (ROWS, 0.95), (ROWS, 1)]
)
def test_quantile_is_exact_with_many_ties_and_many_distinct_values(spark, size, share):
    df = spark.range(size).selectExpr("if(id % 3 = 0, -0.5, sin(id)) AS value")
    assert exact_quantile(df, "value", size, share) == pytest.approx(
        np.quantile(values(df, "value"), share), 1e-14
    )


@pytest.mark.usefixtures("small_skew_limits")
def test_inspection_join_uses_aqe_skew_join_for_hot_order_and_receipt_keys(spark):
    inspections_df = make_skewed_df(spark, "inspection_id", "receipt_id")
    receipts_df = make_skewed_df(spark, "receipt_id", "po_id")
    joined_df = join_inspections_to_orders(
        inspections_df, receipts_df, make_skewed_df(spark, "po_id", "supplier_id")
    )
    assert joined_df.toArrow().num_rows == ROWS
    assert get_final_adaptive_plan(joined_df).count("skew=true") == 2


def test_row_numbers_and_running_sums_continue_across_range_partitions(spark):
    df = spark.range(ROWS).withColumn(
        "weight", expr("if(id % 3 = 0, 50, id % 100) * 100000000")
    )
    sorted_df = sort_into_range_partitions(df, desc("weight"), "id")
    numbered_df = with_running_sum(with_row_number(sorted_df), "weight", "so_far")
    row_numbers, ids, running_sums = zip(
        *values(numbered_df, "place", "id", "so_far"), strict=True
    )
    expected = sorted(df.collect(), key=lambda row: (-row.weight, row.id))
    assert row_numbers == tuple(range(1, ROWS + 1))
    assert ids == tuple(row.id for row in expected)
    assert running_sums == tuple(accumulate(row.weight for row in expected))
    assert max_partition_fraction(sorted_df) < 0.15


def test_deferred_deduplication_shuffles_each_row_once_and_returns_same_rows(spark):
    receipts_df = make_skewed_df(spark, "receipt_id", "po_id", "string(id + 1)")
    orders_df = make_skewed_df(spark, "po_id", "supplier_id")
    receipts_df, orders_df = (
        df.union(df.filter("po_id IN ('1', '5')")) for df in (receipts_df, orders_df)
    )
    with optimize_skew_joins(spark):
        joined_df = join_receipts_to_orders(receipts_df, orders_df, merge_late=True)
        assert (
            count_rows_shuffled(spark, joined_df.toArrow)
            == receipts_df.count() + orders_df.count()
        )
        assert_same_rows(joined_df, join_receipts_to_orders(receipts_df, orders_df))


@pytest.mark.usefixtures("small_skew_limits")
@pytest.mark.parametrize("key", ["receipt_id", "po_id AS receipt_id"])
def test_deferred_deduplication_uses_aqe_skew_join_for_hot_order_key_or_duplicate_receipts(
    spark, configure, key
):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"})
    receipts_df = make_skewed_df(spark, "receipt_id", "po_id").selectExpr(key, "po_id")
    joined_df = join_receipts_to_orders(
        receipts_df, make_skewed_df(spark, "po_id", "supplier_id"), merge_late=True
    )
    assert joined_df.toArrow().num_rows == receipts_df.distinct().count()
    assert "skew=true" in get_final_adaptive_plan(joined_df)
