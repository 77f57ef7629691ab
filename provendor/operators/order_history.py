"""SCD Type 2 order history: order versions and their validity intervals."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from provendor.operators.joins import union_by_name
from provendor.operators.ranking import sort_into_range_partitions, with_row_number
from provendor.sources.schemas import ORDERS, TableSpec
from provendor.sources.scratch import releases_scratch, stage

_TRACKED_COLUMNS = [column for column in ORDERS.columns if column != ORDERS.key]

# Sentinel timestamp for an order's initial state, so that it sorts before every update.
_MIN_TIMESTAMP = -(2**63)

# Each window partition is limited to the states of one order within one block of the sorted table.
_BLOCK_KEY = ["po_id", "block"]
_BLOCK_ROWS = 4000

ORDER_HISTORY = TableSpec(
    "order_history",
    {
        "po_id": "string",
        "version": "int",
        **ORDERS.columns,
        "update_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "changed_columns": "string",
    },
)

# An unchanged state has a null version. It is still stored, since a late-arriving update may land just before it.
ORDER_STATES = TableSpec("order_states", {**ORDER_HISTORY.columns, "moment": "bigint"})
STATE_KEY = ("po_id", "moment")


def build_initial_states(orders: DataFrame) -> DataFrame:
    """Build version 1 of each order, valid from before the start of the change feed."""
    null_columns = ("update_id", "valid_from", "valid_to", "changed_columns")
    nulls = {
        column: lit(None).cast(ORDER_STATES.columns[column]) for column in null_columns
    }
    return orders.withColumns(
        {**nulls, "version": lit(1), "moment": lit(_MIN_TIMESTAMP)}
    )


@releases_scratch
def restated(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the ``stored`` states and return all states of those orders, with versions rebuilt.

    Among updates to an order with the same timestamp, the highest ``update_id`` is kept. States are sorted once and
    split into blocks. Windows run per order and block, so a frequently updated order is spread over many tasks.
    """
    incoming = updates.withColumns(
        {"valid_from": col("changed_at"), "moment": unix_micros("changed_at")}
    )
    latest_state = max_by(
        struct(*_TRACKED_COLUMNS, "update_id", "valid_from"), struct("update_id")
    ).alias("state")
    states = (
        union_by_name(stored, incoming)
        .groupBy(*STATE_KEY)
        .agg(latest_state)
        .select(*STATE_KEY, "state.*")
    )
    return _build_versions(
        _with_changed_columns(states.filter("po_id IS NOT NULL"))
    ).select(*ORDER_STATES.columns)


def get_orders_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return each order's version as of ``moment``. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    has_started = isnull("valid_from") | (col("valid_from") <= moment)
    return history.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > moment))
    )


def _with_changed_columns(states: DataFrame) -> DataFrame:
    """Diff each state against the previous one. Each block's last state is copied into the next block for ``lag``."""
    own_block, next_block = (
        expr(f"(place + {offset}) DIV {_BLOCK_ROWS}") for offset in (0, 1)
    )
    numbered = with_row_number(
        sort_into_range_partitions(states, *STATE_KEY)
    ).withColumn("block", explode(sequence(own_block, next_block)))
    previous_state = lag(struct(*_TRACKED_COLUMNS)).over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    )
    column_diffs = (
        when(~equal_null(column, f"before.{column}"), column)
        for column in sorted(_TRACKED_COLUMNS)
    )
    changed_columns = when(isnotnull("before"), concat_ws(",", *column_diffs)).alias(
        "changed_columns"
    )
    with_previous = numbered.withColumn("before", previous_state).filter(
        col("block") == own_block
    )
    return with_previous.select(*states.columns, "block", changed_columns)


def _build_versions(states: DataFrame) -> DataFrame:
    """Assign ``version`` and ``valid_to`` to initial and changed states, within each block and then across blocks."""
    is_version = col("is_version")
    block_window = Window.partitionBy(*_BLOCK_KEY, "is_version").orderBy("moment")
    version_columns = {
        "version": when(is_version, row_number().over(block_window)),
        "valid_to": when(is_version, lead("valid_from").over(block_window)),
    }
    flagged = states.withColumn("is_version", ~col("changed_columns").eqNullSafe(""))
    versioned = stage(flagged.withColumns(version_columns))
    return versioned.join(
        _compute_block_offsets(versioned), _BLOCK_KEY, "left"
    ).withColumns(
        {
            "version": (col("version") + zeroifnull("versions_before")).cast("int"),
            "valid_to": expr("if(version = versions, next_from, valid_to)"),
        }
    )


def _compute_block_offsets(versioned: DataFrame) -> DataFrame:
    """For multi-block orders, return each block's version count, its offset and the next block's ``valid_from``."""
    by_block = versioned.filter("version IS NOT NULL").groupBy(*_BLOCK_KEY)
    first_valid_from = min_by("valid_from", "version").alias("first_from")
    order_window = Window.partitionBy("po_id").orderBy("block")
    offset_columns = {
        "versions_before": F.sum("versions").over(order_window) - col("versions"),
        "next_from": lead("first_from").over(order_window),
    }
    block_stats = by_block.agg(count("*").alias("versions"), first_valid_from)
    return block_stats.withColumns(offset_columns).filter(
        "versions_before > 0 OR next_from IS NOT NULL"
    )
