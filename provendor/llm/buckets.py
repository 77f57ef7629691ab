"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from provendor.sources.scratch import stage

TILE_COLUMNS = ("low_slice", "high_slice")

# The Bloom filter uses 64 bits per key, up to 2**20 words, which limits the broadcast to about a million long pairs.
_MAX_BLOOM_FILTER_WORDS = 2**20


def assign_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    member_col: str,
    slice_size: int,
    settled: str | None = None,
) -> DataFrame:
    """Replicate each row to every tile it belongs to, adding its ``slice`` and the ``TILE_COLUMNS``.

    Each bucket is hash-partitioned on ``member_col`` into slices of about ``slice_size`` rows, and each pair of slices
    forms a tile, so every pair of rows is compared in exactly one tile. Single-row buckets have no pairs and are
    dropped.

    Rows that share a group id in the ``settled`` column have already been compared. In each bucket, the group with the
    lowest id gets its own slices, which are not paired with each other.
    """
    group_id = col(settled) if settled else lit(None).cast("long")
    counts_by_bucket = (
        df.groupBy(*bucket_cols, group_id.alias("lowest")).count().groupBy(*bucket_cols)
    )
    settled_count = zeroifnull(min_by("count", "lowest"))
    sizes_df = counts_by_bucket.agg(
        F.min("lowest").alias("lowest"),
        F.sum("count").alias("size"),
        ceil((F.sum("count") - settled_count) / slice_size).alias("open"),
        ceil(settled_count / slice_size).alias("closed"),
    )
    is_settled = group_id == col("lowest")
    member_hash = xxhash64(member_col)
    num_open = col("open")
    slice_id = (
        when(is_settled, num_open + pmod(member_hash, "closed"))
        .otherwise(pmod(member_hash, "open"))
        .alias("slice")
    )
    num_tiles = when(is_settled, num_open).otherwise(num_open + col("closed"))
    # Materialize the bucket sizes so that this is a plain join whose skewed buckets AQE can split.
    joined_df = df.join(
        stage(sizes_df.filter("size > 1 AND open > 0")), list(bucket_cols)
    )
    exploded_df = joined_df.select(
        *df.columns, slice_id, explode(sequence(lit(0), num_tiles - 1)).alias("other")
    )
    tile_exprs = dict(
        zip(
            TILE_COLUMNS,
            (least("slice", "other"), greatest("slice", "other")),
            strict=True,
        )
    )
    return exploded_df.withColumns(tile_exprs).drop("other")


def repartition_by_tile(tiled_df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Repartition by tile and sort so that each tile's rows are contiguous, with its low slice first."""
    return tiled_df.repartition(*bucket_cols, *TILE_COLUMNS).sortWithinPartitions(
        *bucket_cols, *TILE_COLUMNS, "slice"
    )


def get_tile_slice_pairs(
    batch: pa.RecordBatch, tiles: list[slice]
) -> list[tuple[slice, slice]]:
    """Return the two row ranges to compare in each tile. They are identical when a slice is paired with itself."""
    slice_ids = batch["slice"].to_numpy()
    starts = [tile.start for tile in tiles]
    low_sizes, high_sizes = (
        np.add.reduceat(
            slice_ids == batch[column].to_numpy(), starts, dtype=int
        ).tolist()
        for column in TILE_COLUMNS
    )
    return [
        (
            slice(tile.start, tile.start + low_size),
            slice(tile.stop - high_size, tile.stop),
        )
        for tile, low_size, high_size in zip(tiles, low_sizes, high_sizes, strict=True)
    ]


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Prefilter ``df`` with a broadcast Bloom filter, without shuffling it, before a join to a much smaller table.

    ``key`` is a 64-bit hash that can be computed on both DataFrames. Every row whose key is in ``keys_df`` passes,
    along with a few false positives. A very large key set saturates the bitmap, which only makes it less selective.
    """
    num_words = min(max(keys_df.count(), 1), _MAX_BLOOM_FILTER_WORDS)
    word_index = pmod(shiftright(key, 6), lit(num_words))
    bit_index = key.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    return df.join(
        broadcast(bitmap_df),
        (word_index == col("sieve_word")) & (getbit("sieve_bits", bit_index) == 1),
        "semi",
    )
