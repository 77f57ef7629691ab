"""Streaming jobs that maintain orders and delivery KPIs from the order change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from provendor.functions.arithmetic import percent, round_half_even
from provendor.functions.measures import is_completed, is_late, is_on_time, is_open
from provendor.operators.filters import filter_not_null
from provendor.plans.jobs.order_changes import OrderStore
from provendor.session import run_concurrently
from provendor.sources.keyed_files import enable_key_pushdown
from provendor.sources.schemas import ORDER_UPDATES, TableSpec
from provendor.sources.scratch import cached, resolve_output_folder
from provendor.sources.tables import Tables
from provendor.sources.upserts import UpsertTable
from provendor.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

_COUNT_COLUMNS = (
    "order_count",
    "open_orders",
    "completed_orders",
    "sla_breach_count",
    "on_time_orders",
)

# Columns needed to compute the counts. Only these are read from the stored orders.
_KPI_INPUT_COLUMNS = ("supplier_id", "status", "expected_delivery", "actual_delivery")

DELIVERY_KPIS = TableSpec(
    "delivery_kpis",
    {
        "supplier_id": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "on_time_rate": "double",
        "last_batch": "bigint",
    },
)


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream ``order_updates`` into the order store, which is initialized from ``purchase_orders``."""
    updates = read_feed(spark, data_dir, ORDER_UPDATES, pace)
    return upsert_order_stream(
        Tables.read(spark, data_dir).orders,
        updates,
        resolve_output_folder(spark, output_dir),
        pace,
    )


def upsert_order_stream(
    orders: DataFrame,
    updates: DataFrame,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each micro-batch of ``updates`` into the order store and return the resulting table.

    The table records each order's latest change, so the query is stateless.
    """
    store = OrderStore(orders.sparkSession, output_dir)
    store.start_from(orders)
    run_stream(
        updates, f"{store.folder}/progress", lambda batch, _: store.apply(batch), pace
    )
    return store.read().drop("merge_action")


def stream_delivery_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain each supplier's open orders, SLA breaches and on-time rate.

    Each change retracts the order's previous contribution, which may belong to a different supplier, and adds the
    new one. Counts are never recomputed, so the cost of a batch does not depend on how many orders a supplier has.
    """
    orders = Tables.read(spark, data_dir).orders
    updates = read_feed(spark, data_dir, ORDER_UPDATES, pace)
    kpi_table = UpsertTable(
        spark, resolve_output_folder(spark, output_dir), DELIVERY_KPIS
    )
    store = OrderStore(spark, kpi_table.folder)

    def initialize_kpis() -> None:
        if not kpi_table.exists():
            kpi_table.replace(
                _aggregate_delivery_kpis(_compute_kpi_deltas(orders, 1), batch_id=-1)
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous = struct(*(f"previous.{column}" for column in _KPI_INPUT_COLUMNS))
        with enable_key_pushdown(spark), cached(
            store.changes_in(batch).withColumn("previous", previous)
        ) as changes:
            deltas = _compute_kpi_deltas(changes, 1).union(
                _compute_kpi_deltas(changes.select("previous.*"), -1)
            )
            current_kpis = kpi_table.read(only=deltas.select("supplier_id").distinct())
            updated_kpis = _aggregate_delivery_kpis(
                deltas.unionByName(current_kpis.select(*deltas.columns)), batch_id
            )
            # Write the KPIs first. If the job stops between the writes, ``last_batch`` makes the replay idempotent.
            kpi_table.upsert(
                updated_kpis.filter(~col("counted_batch").eqNullSafe(batch_id))
            )
            store.upsert(changes)

    run_concurrently(spark, [partial(store.start_from, orders), initialize_kpis])
    run_stream(updates, f"{kpi_table.folder}/progress", process_batch, pace)
    return (
        kpi_table.read().filter("order_count > 0").drop("on_time_orders", "last_batch")
    )


def _compute_kpi_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return each order's contribution to its supplier's counts. A ``sign`` of -1 retracts the contribution."""
    completed = is_completed()
    conditions = (
        lit(True),
        is_open(),
        completed,
        completed & is_late(),
        completed & is_on_time(),
    )
    counts = [
        when(condition, sign).otherwise(0).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
    ]
    return filter_not_null(orders, "supplier_id").select(
        "supplier_id", *counts, lit(None).cast("bigint").alias("last_batch")
    )


def _aggregate_delivery_kpis(contributions: DataFrame, batch_id: int) -> DataFrame:
    return contributions.groupBy("supplier_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        round_half_even(
            percent(F.sum("on_time_orders"), F.sum("completed_orders")), 2
        ).alias("on_time_rate"),
        F.max("last_batch").alias("counted_batch"),
        lit(batch_id).cast("bigint").alias("last_batch"),
    )
