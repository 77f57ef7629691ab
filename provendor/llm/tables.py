"""Helpers for reading corpus tables and locating vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from provendor.sources import files

# Text takes far more work per byte than Spark assumes when it splits files, so small tables are repartitioned.
_BYTES_PER_TASK = 2**20
_SMALL_TABLE_BYTES = 2**24


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` (a file or a folder) with enough partitions to keep the cores busy."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = files.size_in_bytes(spark, path)
    num_partitions = min(
        size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if size_bytes <= _SMALL_TABLE_BYTES and len(df.inputFiles()) < num_partitions
        else df
    )


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)
