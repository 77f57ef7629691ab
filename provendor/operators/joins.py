"""Skew-resistant joins between the tables.

Joins on order and receipt ids shuffle both sides directly, which lets AQE split skewed partitions. AQE cannot do so
next to an aggregation on the join key, as is common for suppliers, so ``lookup`` salts hot keys explicitly.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from provendor.operators.filters import all_not_null, filter_not_null, deduplicate_rows
from provendor.session import RECOMMENDED_SETTINGS, with_settings

# A key gets one salt bucket per 1/4096 share of the orders, so at most 2048 keys are salted.
_SALT_BUCKETS = 4096

# Range joins on periods use bins of 2**7 = 128 days.
_DATE_BIN_BITS = 7

# Maximum size of the broadcast key bitmap, in 64-bit words.
_BITMAP_WORDS = 2**20

_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def lookup(orders: DataFrame, per_supplier: DataFrame, how: str = "left") -> DataFrame:
    """Left- or inner-join orders to a table with one row per supplier, handling skew in the orders.

    If the table is within the session's broadcast threshold, Spark broadcasts it. Otherwise the orders of each hot
    supplier key are salted by ``po_id``, and the supplier's row is replicated for each salt value.
    """
    if _is_broadcastable(per_supplier):
        return orders.join(per_supplier, "supplier_id", how)
    salted, replicated = _salt_join_keys(orders, per_supplier, ["supplier_id"])
    return salted.join(replicated, ["supplier_id", "_salt"], how).drop("_salt")


def _salt_join_keys(
    orders: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` to each order, and replicate each row of ``table`` for every salt value of its key."""
    counts = filter_not_null(orders, *keys).groupBy(*keys).count()
    share = col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = broadcast(
        counts.select(*keys, floor(share * _SALT_BUCKETS).alias("_ways")).filter(
            "_ways > 1"
        )
    )
    num_salts = coalesce("_ways", lit(1))
    # Null join keys never match, so those orders can be spread across all buckets.
    salt = pmod(
        xxhash64("po_id"), when(all_not_null(*keys), num_salts).otherwise(_SALT_BUCKETS)
    )
    salted = orders.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.drop("_ways"), replicated.drop("_ways")


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left anti join on ``keys`` without shuffling most of ``left``. Key types must match on both sides.

    If the right keys are too large to broadcast, a bitmap of their hashes is broadcast as a Bloom filter, and only
    candidate matches go through the join. Very many keys saturate the bitmap, which affects only performance.
    """
    right = right.select(*keys)
    if _is_broadcastable(right):
        return left.join(right, list(keys), "left_anti")
    key_hash = xxhash64(*keys)
    word = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit = key_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = broadcast(
        right.groupBy(word.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_match = (word == col("_word")) & (getbit("_bits", bit) == 1)
    candidates, unmatched = (
        left.join(bitmap, might_match, how) for how in ("left_semi", "left_anti")
    )
    return candidates.join(right, list(keys), "left_anti").unionByName(unmatched)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Aggregating the result by a shared key can replace a join, and partial aggregation reduces hot keys before the
    shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_supplier(
    df: DataFrame, suppliers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add the supplier's ``columns`` to each row. Rows with no matching supplier get nulls."""
    return df.join(suppliers.select("supplier_id", *columns), "supplier_id", "left")


def optimize_skew_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily force AQE skew join optimization, even if it adds a shuffle. Results are unaffected.

    Joins built and run in this context with ``merge_late`` deduplicate after the join shuffle, which saves a shuffle.
    """
    return with_settings(spark, _SKEW_JOIN_SETTINGS)


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let AQE use a shuffled hash join when every partition of one side is small.

    Ids with a common prefix are slow to sort. Results are unaffected.
    """
    return with_settings(
        spark,
        {_HASH_JOIN_THRESHOLD_KEY: RECOMMENDED_SETTINGS[_HASH_JOIN_THRESHOLD_KEY]},
    )


def _join_and_deduplicate(
    df: DataFrame,
    key: str,
    join_key: str,
    parents: DataFrame,
    how: str,
    merge_late: bool,
) -> DataFrame:
    if not merge_late or any(
        df.sparkSession.conf.get(name) != value
        for name, value in _SKEW_JOIN_SETTINGS.items()
    ):
        return deduplicate_rows(df, key, join_key).join(parents, join_key, how)
    # Duplicates share a join key, so the join co-locates them. If AQE splits the partition, each split emits only one.
    joined = df.withColumn("_copy", monotonically_increasing_id()).join(
        parents, join_key, how
    )
    ranked = joined.withColumn(
        "_copy", rank().over(Window.partitionBy(join_key, key).orderBy("_copy"))
    )
    return ranked.filter("_copy = 1").drop("_copy")


def join_receipts_to_orders(
    receipts: DataFrame, orders: DataFrame, merge_late: bool = False
) -> DataFrame:
    """Deduplicate receipts and inner-join them to ``orders``."""
    return _join_and_deduplicate(
        receipts, "receipt_id", "po_id", orders, "inner", merge_late
    )


def join_inspections_to_receipts(
    inspections: DataFrame,
    receipts: DataFrame,
    how: str = "inner",
    merge_late: bool = False,
) -> DataFrame:
    """Deduplicate inspections and join them to ``receipts``, which must already be deduplicated."""
    return _join_and_deduplicate(
        inspections, "inspection_id", "receipt_id", receipts, how, merge_late
    )


def join_inspections_to_orders(
    inspections: DataFrame, receipts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Deduplicate inspections and inner-join them to their receipts and ``orders``.

    Filtering ``orders`` beforehand selects inspections by their order, regardless of inspection date.
    """
    return join_inspections_to_receipts(
        inspections, join_receipts_to_orders(receipts, orders)
    )


def join_orders_to_periods(
    orders: DataFrame, periods: DataFrame, how: str = "left"
) -> DataFrame:
    """Range-join each order to the supplier period, ``first_day`` to ``last_day``, that contains its order date.

    A supplier's periods must not overlap. The join key includes a date bin, so an order is compared only with the
    few periods in its bin rather than all of its supplier's periods. A period is replicated only for bins that have
    orders, which keeps open-ended periods cheap. Hot (supplier, bin) keys are salted as in ``lookup``.
    """
    orders = orders.withColumn("_block", _date_bin("order_date"))
    periods = periods.withColumn(
        "_blocks",
        orders.select("_block").distinct().agg(collect_list("_block")).scalar(),
    )
    bins = F.filter(
        "_blocks",
        lambda bin_id: bin_id.between(_date_bin("first_day"), _date_bin("last_day")),
    )
    keys = ["supplier_id", "_block"]
    orders, period_bins = _salt_join_keys(
        orders, periods.withColumn("_block", explode(bins)).drop("_blocks"), keys
    )
    key_aliases = {key: f"_period_{key}" for key in (*keys, "_salt")}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    range_condition = expr("order_date BETWEEN first_day AND last_day")
    joined = orders.join(
        period_bins.withColumnsRenamed(key_aliases),
        [*key_conditions, range_condition],
        how,
    )
    return joined.drop("_block", "_salt", *key_aliases.values())


def _date_bin(column: str) -> Column:
    return shiftright(unix_date(column), _DATE_BIN_BITS)
