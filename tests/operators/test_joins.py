"""Tests for joins that avoid shuffling most rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from provendor.operators.joins import anti_join
from provendor.sources.schemas import TableSpec
from provendor.sources.upserts import UpsertTable
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def test_anti_join_matches_left_anti_with_null_and_duplicate_keys(spark):
    left_df = spark.range(3000).selectExpr(
        "if(id % 7 = 0, NULL, string(id % 900)) AS key", "id % 2 AS kind", "id"
    )
    right_df = left_df.filter("id % 5 = 0").select("kind", "key")
    join_keys = ["key", "kind"]
    assert_same_rows(
        anti_join(left_df, right_df, join_keys),
        left_df.join(right_df, join_keys, "left_anti"),
    )


def test_read_after_upsert_preserves_range_partitioning_of_unchanged_rows(spark, out):
    table = UpsertTable(
        spark, out, TableSpec("numbers", {"id": "bigint", "value": "bigint"})
    )
    table.replace(spark.range(4000).withColumn("value", col("id")))
    table.upsert(spark.range(1, 4000, 100).withColumn("value", -col("id")))
    unchanged_df = (
        table.read().withColumn("task", spark_partition_id()).filter("value >= 0")
    )
    id_spans, row_counts = zip(
        *unchanged_df.groupBy("task")
        .agg(F.max("id") - F.min("id"), count("*"))
        .drop("task")
        .collect()
    )
    assert sum(row_counts) == 3960 and len(id_spans) > 1 and sum(id_spans) < 8000
