"""Incrementally update the stored orders and their history from the order change feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from provendor.operators.filters import filter_not_null
from provendor.operators.order_history import (
    ORDER_HISTORY,
    ORDER_STATES,
    STATE_KEY,
    build_initial_states,
    get_orders_as_of,
    restated,
)
from provendor.operators.updates import (
    STORED_ORDERS,
    with_update_metadata,
    get_effective_changes,
    get_latest_updates,
)
from provendor.sources.keyed_files import enable_key_pushdown
from provendor.sources.schemas import ORDER_UPDATES
from provendor.sources.scratch import cached, resolve_output_folder, scratch_scope
from provendor.sources.tables import Tables, read_table
from provendor.sources.upserts import UpsertTable


class OrderStore(UpsertTable):
    """The stored orders table. Applying updates writes only the affected orders."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, STORED_ORDERS)

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table with ``orders`` if it does not already exist."""
        if not self.exists():
            self.replace(with_update_metadata(orders))

    def changes_in(self, updates: DataFrame) -> DataFrame:
        """Return the rows to upsert for ``updates``, each with the row it replaces; see ``get_effective_changes``."""
        latest_updates = get_latest_updates(updates)
        return get_effective_changes(self.read(only=latest_updates), latest_updates)

    def apply(self, updates: DataFrame) -> None:
        """Upsert updates that are newer than the stored rows. Batches may arrive out of order or be replayed."""
        with enable_key_pushdown(self.spark):
            self.upsert(self.changes_in(updates))


class HistoryStore(UpsertTable):
    """The full state history of every order. Applying updates reads and writes only the affected orders."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ORDER_STATES, STATE_KEY)

    def start_from(self, orders: DataFrame) -> None:
        """Write ``orders`` as the initial versions if the history does not already exist."""
        if not self.exists():
            self.replace(build_initial_states(orders))

    def apply(self, updates: DataFrame) -> None:
        """Merge updates into the history in event-time order. Batches may arrive out of order or be replayed."""
        with scratch_scope(), enable_key_pushdown(self.spark), cached(
            updates.select("po_id").distinct()
        ) as changed_keys:
            self.upsert(restated(self.read(only=changed_keys), updates))

    def versions(self) -> DataFrame:
        """Return the order states that differ from their preceding state."""
        return filter_not_null(self.read(), "version").select(*ORDER_HISTORY.columns)


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``order_updates`` into the stored orders, initialized from ``purchase_orders``, and return the table."""
    updates = read_table(spark, data_dir, ORDER_UPDATES)
    store = OrderStore(spark, resolve_output_folder(spark, output_dir))
    store.start_from(Tables.read(spark, data_dir).orders)
    store.apply(updates)
    return store.read().drop("last_changed_at")


def order_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ``order_updates`` into the stored order history and return every version with its changes.

    The history is initialized from ``purchase_orders``. A late-arriving update renumbers subsequent versions.
    """
    updates = read_table(spark, data_dir, ORDER_UPDATES)
    store = HistoryStore(spark, resolve_output_folder(spark, output_dir))
    store.start_from(Tables.read(spark, data_dir).orders)
    store.apply(updates)
    return store.versions()


def orders_as_of(spark: SparkSession, history_dir: str, moment: datetime) -> DataFrame:
    """Return a point-in-time snapshot of orders from a stored history. A naive ``moment`` is interpreted as UTC."""
    store = HistoryStore(spark, history_dir)
    if not store.exists():
        raise FileNotFoundError(f"No order history in {history_dir}")
    return get_orders_as_of(
        store.versions(), moment.replace(tzinfo=moment.tzinfo or UTC)
    )
