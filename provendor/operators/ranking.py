"""Top-k rankings, percentage shares, and row numbers over a global ordering.

An unpartitioned window would move every row into a single task. Instead, rows are range-partitioned, each partition is
processed independently, and only one aggregate per partition is collected to compute offsets across partitions.
"""

import math
import operator
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from provendor.functions.arithmetic import percent
from provendor.sources.scratch import checkpoint

_SKETCH_ACCURACY = 1000


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows in sort order with a 1-based ``place``. The window runs over only those rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_by_key(df: DataFrame, k: int, order_by: Column, key: str) -> DataFrame:
    """Apply ``top_k`` with ties broken by ascending ``key``, for data that is cheap to rescan but has costly columns.

    Spark computes every column before sorting. Collecting the top ``k`` keys first limits that work to their rows.
    """
    top_keys = [
        row[0] for row in df.orderBy(order_by, key).limit(k).select(key).collect()
    ]
    return top_k(df.filter(col(key).isin(top_keys) | isnull(key)), k, order_by, key)


def with_share(counts_df: DataFrame, column: str) -> DataFrame:
    """Add ``share_pct``: each row's percentage of the total of ``column``."""
    return counts_df.withColumn(
        "share_pct", percent(column, counts_df.agg(F.sum(column)).scalar())
    )


def sort_into_range_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows into range partitions for ``with_row_number`` and running aggregates. The sort key must be unique.

    Spark picks partition boundaries by sampling, so checkpointing keeps them stable for later passes and task retries.
    """
    return checkpoint(df.orderBy(*order_by))


def with_row_number(sorted_df: DataFrame, name: str = "place") -> DataFrame:
    """Add consecutive 1-based row numbers to the output of ``sort_into_range_partitions``.

    The input may have been filtered or projected since it was sorted.
    """
    return sorted_df.withColumn(
        name,
        _aggregate_preceding_partitions(sorted_df, count("*"))
        + _row_index_in_partition()
        + 1,
    )


def with_running_sum(sorted_df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the running sum of an integer ``column`` to the output of ``sort_into_range_partitions``."""
    offsets_df = _with_partition_offsets(
        sorted_df, _aggregate_preceding_partitions(sorted_df, F.sum(column))
    )
    return offsets_df.select(
        *sorted_df.columns,
        (col("_before") + _running_aggregate(F.sum(column))).alias(name)
    )


def with_running_min(sorted_df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the running minimum of a double ``column`` to the output of ``sort_into_range_partitions``."""
    offsets_df = _with_partition_offsets(
        sorted_df,
        _aggregate_preceding_partitions(sorted_df, F.min(column), min, math.inf),
    )
    return offsets_df.select(
        *sorted_df.columns,
        least("_before", _running_aggregate(F.min(column))).alias(name)
    )


def exact_quantile(df: DataFrame, column: str, size: int, probability: float) -> float:
    """Return the interpolated quantile of a column's ``size`` non-null values, regardless of cardinality.

    An approximate quantile sketch with known rank error bounds the result, so only values within the bounds are sorted.
    """
    value, (lower_index, fraction) = col(column), divmod((size - 1) * probability, 1)
    error_margin = 2 / _SKETCH_ACCURACY + 2 / size
    probabilities = [
        max(probability - error_margin, 0.0),
        min(probability + error_margin, 1.0),
    ]
    ((lower_bound, upper_bound),) = df.agg(
        percentile_approx(column, probabilities, _SKETCH_ACCURACY)
    ).first()
    # Group all values below the lower bound under null, which sorts first.
    counts_df = (
        df.filter(value <= upper_bound)
        .groupBy(when(value >= lower_bound, value).alias(column))
        .count()
    )
    cumulative_df = with_running_sum(
        sort_into_range_partitions(counts_df, column), "count", "reached"
    )
    lower, upper = cumulative_df.agg(
        *(
            F.min(when(col("reached") > i, value))
            for i in (lower_index, lower_index + 1)
        )
    ).first()
    return lower + (upper - lower) * fraction if fraction else lower


def _row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition, from the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def _aggregate_preceding_partitions(
    sorted_df: DataFrame,
    aggregate: Column,
    combine: Callable = operator.add,
    identity: float = 0,
) -> Column:
    """Combine ``aggregate`` across all partitions preceding the current row's partition."""
    partition_aggs = dict(
        sorted_df.groupBy(spark_partition_id())
        .agg(coalesce(aggregate, lit(identity)))
        .collect()
    )
    preceding_aggs = (
        partition_aggs.get(index, identity)
        for index in range(max(partition_aggs, default=0))
    )
    return get(
        lit(list(accumulate(preceding_aggs, combine, initial=identity))),
        spark_partition_id(),
    )


def _with_partition_offsets(sorted_df: DataFrame, offset: Column) -> DataFrame:
    return sorted_df.withColumns(
        {
            "_range": spark_partition_id(),
            "_row": _row_index_in_partition(),
            "_before": offset,
        }
    )


def _running_aggregate(aggregate: Column) -> Column:
    partition_window = Window.partitionBy("_range").orderBy("_row")
    return aggregate.over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
