"""Apply the order change feed. Conflicts resolve by latest timestamp, then highest ID, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from provendor.operators.joins import anti_join
from provendor.sources.schemas import ORDERS, TableSpec

# Each order tracks its last applied update so that stale and duplicate updates can be ignored.
STORED_ORDERS = TableSpec(
    ORDERS.name,
    {
        **ORDERS.columns,
        "last_update_id": "bigint",
        "last_changed_at": "timestamp",
        "merge_action": "string",
    },
)


def with_update_metadata(orders: DataFrame) -> DataFrame:
    """Add the initial update-tracking columns to orders that have not been updated yet."""
    return orders.withColumns(
        {
            "last_update_id": lit(None).cast("bigint"),
            "last_changed_at": lit(None).cast("timestamp"),
            "merge_action": lit("kept"),
        }
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order. Partial aggregation reduces hot keys before the shuffle."""
    changes = updates.withColumnsRenamed(
        {"update_id": "last_update_id", "changed_at": "last_changed_at"}
    )
    payload = struct(*(column for column in changes.columns if column != "po_id"))
    latest_update = max_by(payload, struct("last_changed_at", "last_update_id"))
    return (
        changes.groupBy("po_id")
        .agg(latest_update.alias("winner"))
        .select("po_id", "winner.*")
    )


def merge_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest state of every order in either input. Most unchanged orders are not shuffled."""
    latest_updates = get_latest_updates(updates).select(*orders.columns)
    return anti_join(orders, latest_updates, ["po_id"]).unionByName(latest_updates)


def get_effective_changes(
    stored_orders: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Return the rows to upsert: those from ``get_latest_updates`` that are newer than ``stored_orders``.

    The ``previous`` column holds the row being replaced, or null for a new order.
    """
    is_newer = isnull("previous.last_update_id") | (
        struct("last_changed_at", "last_update_id")
        > struct("previous.last_changed_at", "previous.last_update_id")
    )
    inserted_by_feed = isnull("previous.po_id") | (
        col("previous.merge_action") == "inserted"
    )
    return (
        latest_updates.join(
            stored_orders.select("po_id", struct("*").alias("previous")),
            "po_id",
            "left",
        )
        .filter(is_newer)
        .withColumn(
            "merge_action", when(inserted_by_feed, "inserted").otherwise("updated")
        )
    )
