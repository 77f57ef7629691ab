"""Tests for the arithmetic helpers, using Python's exact fractions as the reference."""

import math
import statistics
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from provendor.functions.arithmetic import (
    clip,
    exact_mean,
    exact_sum,
    percent,
    round_half_even,
    sample_variance,
)
from tests.support.rows import index_by_key, values


def make_grouped_data(spark, groups):
    rows = [
        {"group": group_id, "value": float(value)}
        for group_id, group in enumerate(groups)
        for value in group
    ]
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .repartition(5)
        .groupBy("group")
    )


def test_rounding_thousandths_matches_decimal_rounding(spark):
    rounded = spark.range(-20_000, 20_000).withColumn(
        "rounded", round_half_even(col("id") / 1000, 2)
    )
    assert index_by_key(rounded, "id", "rounded") == {
        n: float(round(Fraction(n, 1000), 2)) for n in range(-20_000, 20_000)
    }


def test_rounding_products_matches_decimal_rounding(spark):
    quantity = (col("id") % 97) / 10
    price = col("id") / 100
    rounded = spark.range(30_000).withColumn(
        "rounded", round_half_even(quantity * price, 2)
    )
    assert index_by_key(rounded, "id", "rounded") == {
        n: float(round(Fraction(n % 97 * n, 1000), 2)) for n in range(30_000)
    }


def test_values_near_midpoint_are_not_rounded_as_ties(spark):
    rounded_columns = [
        round_half_even(lit(value), 2)
        for value in (2.6650000000001, 2.6749999999999, 3333333333341.367)
    ]
    assert tuple(spark.range(1).select(*rounded_columns).first()) == (
        2.67,
        2.67,
        3333333333341.37,
    )


def test_rounding_never_returns_negative_zero(spark):
    (rounded,) = spark.range(1).select(round_half_even(lit(-0.001), 2)).first()
    assert math.copysign(1, rounded) == 1


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.decimals(-(10**6), 10**6, places=3), min_size=1, max_size=8),
        min_size=30,
        max_size=30,
    )
)
def test_sum_and_mean_match_decimal_arithmetic(spark, groups):
    aggregates = make_grouped_data(spark, groups).agg(
        exact_sum("value").alias("total"),
        exact_mean("value").alias("mean"),
        round_half_even(exact_mean("value"), 2).alias("rounded"),
    )
    for group_id, actual in index_by_key(
        aggregates, "group", "total", "mean", "rounded"
    ).items():
        total = Fraction(sum(groups[group_id]))
        mean = total / len(groups[group_id])
        assert actual == (float(total), float(mean), float(round(mean, 2)))


def test_exact_sum_preserves_precision_of_long_fractions_and_large_values(spark):
    groups = [[100 / 3] * 3, [1e-9, 2e-9], [1e18, 2.5e17], [1e303, 1]]
    totals = index_by_key(
        make_grouped_data(spark, groups).agg(exact_sum("value").alias("total")),
        "group",
        "total",
    )
    assert totals == pytest.approx(
        {0: 100, 1: 3e-9, 2: 1.25e18, 3: 1e303}, rel=1e-15, abs=0
    )


def test_sample_variance_is_exact_at_boundary(spark):
    value = col("value")
    groups = [[1003, 1010, 1017], [4, 9, 11, 30], [5]]
    variance = sample_variance(count(value), F.sum(value), F.sum(value * value)).alias(
        "variance"
    )
    actual = index_by_key(
        make_grouped_data(spark, groups).agg(variance), "group", "variance"
    )
    assert actual == {0: 49, 1: statistics.variance(groups[1]), 2: None}


def test_clipped_percentage_preserves_nulls(spark):
    pairs = spark.createDataFrame(
        [(-1, 2), (1, 2), (3, 2), (1, 0), (None, 2)], "part int, whole int"
    )
    clipped = pairs.select(clip(percent("part", "whole"), 0, 100).alias("share"))
    assert values(clipped, "share") == [None, None, 0, 50, 100]
