"""Tests for train/test splits and model evaluation metrics."""

import math

import pytest
from pyspark.sql.functions import expr
from provendor.models.splits import (
    stratified_sample,
    split_train_test,
    stratified_split,
)
from tests.support.rows import index_by_key, values


def test_split_holds_out_20_percent_regardless_of_row_order(spark):
    df = spark.range(10_000)
    test_ids = values(split_train_test(df, "id").filter("is_test"), "id")
    assert len(test_ids) == pytest.approx(2000, abs=200)
    assert (
        values(split_train_test(df.repartition(7), "id").filter("is_test"), "id")
        == test_ids
    )
    assert (
        values(split_train_test(df, "id", seed=1).filter("is_test"), "id") != test_ids
    )


def test_split_keeps_at_least_one_training_row(spark):
    assert values(split_train_test(spark.range(3), "id", test_share=1), "is_test") == [
        False,
        True,
        True,
    ]


def test_stratified_sample_keeps_every_class_and_does_not_downsample_small_tables(
    spark,
):
    df = spark.range(20_001).withColumn(
        "label", expr("if(id = 0, 'rare', if(id % 4 = 0, 'some', 'many'))")
    )
    sample_df, sample_size = stratified_sample(df, "id", "label", limit=1000)
    expected = {
        "rare": 1,
        "some": pytest.approx(250, abs=50),
        "many": pytest.approx(750, abs=90),
    }
    assert (
        sample_size,
        index_by_key(sample_df.groupBy("label").count(), "label", "count"),
    ) == (1000, expected)
    assert stratified_sample(df, "id", "label", limit=20_001)[0].count() == 20_001


def test_stratified_split_holds_out_20_percent_per_class_rounded_to_nearest_row(spark):
    label = expr(
        "CASE WHEN id < 2 THEN 'two' WHEN id < 5 THEN 'three' WHEN id < 13 THEN 'eight' ELSE 'many' END"
    )
    df = spark.range(1010).withColumn("label", label)
    classes = ["two", "three", "eight", "many", "absent"]
    test_df = stratified_split(df, "id", "label", classes).filter("is_test")
    assert index_by_key(test_df.groupBy("label").count(), "label", "count") == {
        "three": 1,
        "eight": 2,
        "many": 199,
    }
    repartitioned_test_df = stratified_split(
        df.repartition(7), "id", "label", classes
    ).filter("is_test")
    assert values(repartitioned_test_df, "id") == values(test_df, "id")
