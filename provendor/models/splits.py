"""Deterministic splits and samples, based on a hash of each row's key rather than its position or partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from provendor.operators.ranking import sort_into_range_partitions, with_row_number

SEED = 42
TEST_FRACTION = 0.2

# Training exceeds this many tasks only when needed to stay within _MAX_ROWS_PER_TASK.
_TRAINING_TASKS = 12
_MAX_ROWS_PER_TASK = 50_000


def hash_to_uniform(key: str, seed: int) -> Column:
    """Hash ``key`` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), key), 11) / 2**53


def split_train_test(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for about ``test_share`` of the rows. The row with the highest hash is always training."""
    hash_value = hash_to_uniform(key, seed)
    (max_hash,) = df.agg(zeroifnull(F.max(hash_value))).first()
    return df.withColumn("is_test", hash_value < min(test_share, max_hash))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    classes: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Filter to ``classes`` and add ``is_test``, true for ``test_share`` of each class, rounded to the nearest row.

    A single range-partitioned sort randomises the order within each class, so a large class is spread over many tasks.
    Only one cutoff per class is collected.
    """
    shuffled = with_row_number(
        sort_into_range_partitions(
            df.filter(col(label).isin(*classes)), label, hash_to_uniform(key, seed), key
        ),
        "_place",
    )
    cutoffs = (
        shuffled.groupBy(label)
        .agg(F.min("_place") + F.round(count("*") * test_share))
        .collect()
    )
    is_test = lit(False)
    for class_name, cutoff in cutoffs:
        is_test |= (col(label) == class_name) & (col("_place") < cutoff)
    return shuffled.withColumn("is_test", is_test).drop("_place")


def stratified_sample(
    df: DataFrame, key: str, label: str, limit: int, seed: int = SEED
) -> tuple[DataFrame, int]:
    """Return a sample of up to roughly ``limit`` rows and its expected size.

    Every class is sampled at the same rate and keeps at least one row.
    """
    hash_value = hash_to_uniform(key, seed + 1)
    class_stats = (
        df.groupBy(label)
        .agg(count("*").alias("size"), F.min(hash_value).alias("lowest"))
        .collect()
    )
    size = sum(row.size for row in class_stats)
    return df.filter(
        (hash_value * size < limit)
        | hash_value.isin([row.lowest for row in class_stats])
    ), min(size, limit)


def repartition_for_training(
    df: DataFrame, key: str, size: int, rows_per_task: int
) -> DataFrame:
    """Repartition about ``size`` training rows by ``key`` and sort within partitions.

    MLlib draws bootstrap samples by position, so a fixed layout makes training reproducible across clusters and
    retries. Every task sends a histogram for every node, and the node count grows with the row count. If the task count
    did too, network traffic would grow quadratically, so beyond a dozen tasks each gets more than ``rows_per_task``.
    """
    num_partitions = max(
        min(math.ceil(size / rows_per_task), _TRAINING_TASKS),
        math.ceil(size / _MAX_ROWS_PER_TASK),
        1,
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def repartition_evenly(df: DataFrame, key: Column | str) -> DataFrame:
    """Distribute rows evenly across all shuffle partitions before expensive per-row work.

    Spark sizes partitions by bytes, which would leave narrow rows that are costly to score in too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )
