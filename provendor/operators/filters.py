"""Row filters and deduplication."""

import operator
from collections.abc import Iterator
from datetime import date
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, first, isnotnull, lit

from provendor.functions.measures import is_completed, is_resolved

# Sentinel value that disables a filter. Also used as the label of total rows.
ALL = "All"


def filter_orders(
    orders: DataFrame,
    start: date | None = None,
    end: date | None = None,
    category: str | None = None,
) -> DataFrame:
    """Filter orders by inclusive date range and category. None, an empty category or "All" disables that filter."""
    orders = _filter_date_range(orders, "order_date", start, end)
    return (
        orders.filter(col("category") == category)
        if category and category != ALL
        else orders
    )


def filter_communications(
    communications: DataFrame,
    start: date | None = None,
    end: date | None = None,
    resolved_only: bool = False,
) -> DataFrame:
    """Filter communications by inclusive date range, optionally keeping only resolved ones."""
    communications = _filter_date_range(communications, "comm_date", start, end)
    return communications.filter(is_resolved()) if resolved_only else communications


def filter_completed_orders(
    orders: DataFrame, population: str = "completed"
) -> DataFrame:
    """Return orders that are completed under one of the definitions in ``measures.COMPLETION_FILTERS``."""
    return orders.filter(is_completed(population))


def filter_active_suppliers(suppliers: DataFrame) -> DataFrame:
    """Return suppliers flagged as active."""
    return suppliers.filter("is_active = 1")


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(all_not_null(*columns))


def deduplicate_by_key(
    df: DataFrame, key: str, *columns: Column | str, for_join: bool = False
) -> DataFrame:
    """Select distinct ``key`` and ``columns`` from a table in which rows sharing a key are exact duplicates.

    Duplicates are dropped before the shuffle, so a heavily duplicated row does not cause skew. ``for_join`` skips
    this map-side step and instead leaves the rows partitioned and sorted by ``key``, ready for a join on it.
    """
    df = df.select(key, *columns)
    if not for_join:
        return df.distinct()
    row_number = F.row_number().over(Window.partitionBy(*df.columns).orderBy(key))
    return (
        df.repartition(key)
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy")
    )


def deduplicate_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key``, but keep all columns. Column pruning still applies.

    Including the foreign key in ``keys`` enables hash aggregation, which Spark cannot use with non-key string columns.
    ``dropDuplicates`` gives the same plan, but Spark fails on ``exceptAll`` over its result.
    """
    first_values = [
        first(column).alias(column) for column in df.columns if column not in keys
    ]
    return df.groupBy(*keys).agg(*first_values) if first_values else df.distinct()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row seen for each ``key`` in a stream.

    Spark's streaming deduplication shuffles every row, so each Arrow batch is deduplicated beforehand.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def explode_with_overall(*labels: Column) -> Column:
    """Explode into one row per label plus an "All" row, so that a single aggregation also produces the totals."""
    return explode(array(*labels, lit(ALL)))


def _filter_date_range(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    if start is not None:
        df = df.filter(col(column) >= start)
    if end is not None:
        df = df.filter(col(column) <= end)
    return df
