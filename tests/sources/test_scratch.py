"""Test that a scratch scope cleans up only the intermediate tables it created."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from provendor.session import run_concurrently
from provendor.sources.scratch import (
    checkpoint,
    releases_scratch,
    new_scratch_folder,
    scratch_scope,
    stage,
)
from tests.support.executors import simulate_executor_loss
from tests.support.scratch import new_scratch


def test_retains_only_tables_referenced_by_result(spark):
    @releases_scratch
    def job():
        staged_df = stage(spark.range(10))
        filtered_df = checkpoint(
            stage(staged_df.filter("id > 2"), bulky=True).repartition(2)
        )
        stage(checkpoint(filtered_df))
        max_id_df = stage(staged_df.agg(F.max("id")))
        return (
            filtered_df.alias("a")
            .join(filtered_df.alias("b"), "id")
            .filter(col("id") < max_id_df.scalar())
        )

    with new_scratch(spark) as remaining_scratch:
        result = job()
    simulate_executor_loss(spark)
    assert len(remaining_scratch) == 2
    assert sorted(row.id for row in result.collect()) == [3, 4, 5, 6, 7, 8]


def test_outer_scope_takes_ownership_of_retained_tables(spark):
    with new_scratch(spark) as remaining_scratch, scratch_scope():
        inner_df = releases_scratch(stage)(
            spark.range(4).withColumn("odd", col("id") % 2), ["odd"]
        )
        assert inner_df.count() == 4
    assert not remaining_scratch


def test_tables_staged_in_threads_can_be_released_early(spark):
    with scratch_scope() as scratch:
        with new_scratch(spark) as remaining_scratch:
            retained_df, _ = run_concurrently(
                spark, [lambda: stage(spark.range(3)), lambda: stage(spark.range(5))]
            )
            scratch.release(retained_df)
        assert len(remaining_scratch) == 1 and retained_df.count() == 3


def test_directory_is_retained_while_its_files_are_referenced(spark):
    with scratch_scope() as scratch:
        path = f"{new_scratch_folder(spark)}/inner.parquet"
        spark.range(3).write.parquet(path)
        retained_df = scratch.keep(spark.read.parquet(path))
    assert retained_df.count() == 3


def test_scope_cleans_up_all_tables_on_failure(spark):
    with new_scratch(spark) as remaining_scratch, pytest.raises(
        Exception, match="on purpose"
    ), scratch_scope() as scratch:
        scratch.keep(stage(spark.range(3)))
        stage(
            spark.range(1, numPartitions=1).select(
                raise_error("on purpose").cast("int").alias("value")
            )
        )
    assert not remaining_scratch


def test_scope_preserves_preexisting_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    existing_df = stage(spark.range(2))
    with scratch_scope():
        checkpoint(existing_df.union(spark.read.parquet(f"{tmp_path}/given")))
    assert existing_df.count() == 2 and Path(tmp_path, "given").exists()


def test_staged_tables_use_zstd_compression(spark):
    staged_files = stage(spark.range(10)).inputFiles()
    assert staged_files and all(path.endswith(".zstd.parquet") for path in staged_files)
