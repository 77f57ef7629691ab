"""Parquet files sorted by key, so that key lookups can skip row groups and pages through predicate pushdown."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from provendor.session import with_settings

# A Parquet page is the smallest unit that a lookup can read.
_PAGE_ROWS = 64

# Spark pushes IN lists up to this threshold down to Parquet as individual comparisons, which enables page pruning.
# The predicate is nested as deep as the list is long, so large key sets are split across several IN lists.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_IN_LIST = 128
_MAX_IN_LISTS = 32


def write_sorted(
    df: DataFrame, path: str, keys: Sequence[str], in_ranges: bool = True
) -> None:
    """Write ``df`` as Parquet, with each file sorted by ``keys``.

    ``in_ranges`` also range-partitions the data, so that a key lookup reads one file instead of all of them.
    This costs a shuffle, which is worthwhile for large tables.
    """
    partitioned_df = df.repartitionByRange(*keys) if in_ranges else df
    writer = partitioned_df.sortWithinPartitions(*keys).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )
    writer.parquet(path, compression="zstd")


def enable_key_pushdown(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow lookups built and executed in this context to push down thousands of keys. Results are unaffected."""
    return with_settings(spark, {_IN_FILTER_THRESHOLD_KEY: str(_KEYS_PER_IN_LIST)})


def build_key_pushdown_filter(
    spark: SparkSession, keys_df: DataFrame, key: str
) -> Column:
    """Build a filter that ``spark`` can push down to scans, matching at least the rows whose ``key`` is in ``keys_df``.

    The filter lists the lowest 4,096 keys under ``enable_key_pushdown`` (320 otherwise) and covers any remaining keys
    with an open-ended range predicate. Each listed key reads at most one page. If IDs increase over time, the listed
    keys are the scattered corrections to old rows, and the rest are clustered at the end of the table. Keys must be
    strings or integers.
    """
    chunk_size = min(
        max(int(spark.conf.get(_IN_FILTER_THRESHOLD_KEY)), 1), _KEYS_PER_IN_LIST
    )
    limit = chunk_size * _MAX_IN_LISTS
    literals = [
        _to_sql_literal(row[0])
        for row in keys_df.select(key).dropna().distinct().orderBy(key).take(limit + 1)
    ]
    in_keys = literals[:limit]
    range_filters = [f"`{key}` >= {value}" for value in literals[limit:]]
    in_filters = [
        f"`{key}` IN ({', '.join(in_keys[i : i + chunk_size])})"
        for i in range(0, len(in_keys), chunk_size)
    ]
    # Parsing a single SQL string is much faster than sending thousands of literals to the JVM one by one.
    return expr(" OR ".join([*range_filters, *in_filters]) or "false")


def _to_sql_literal(key: str | int) -> str:
    """Convert a key to a SQL literal. Non-alphanumeric strings are hex-encoded to prevent SQL injection."""
    if isinstance(key, int):
        return str(key)
    return f"'{key}'" if key.isalnum() else f"CAST(X'{key.encode().hex()}' AS STRING)"
