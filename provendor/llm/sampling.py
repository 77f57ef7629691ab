"""Bounded, deterministic sampling for fitting models and choosing shards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash. Rows are prefiltered to keep the shuffle small."""
    hash_fraction = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) / 2**53
    return (
        df.filter(hash_fraction * df.count() < 2 * limit + 100)
        .distinct()
        .orderBy(hash_fraction)
        .limit(limit)
    )
