"""Tests for survival curves, trend significance and reorder points against hand-computed and pure Python results."""

import math
import random
import statistics
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest

from provendor.functions.normal import two_sided_p_value
from provendor.operators.stock import reorder_points
from provendor.operators.survival import lead_time_survival
from provendor.plans.reports.quality import defect_trend_significance
from provendor.sources.schemas import INSPECTIONS, ORDERS, RECEIPTS
from tests.support.rows import (
    TODAY,
    add_days,
    create_df,
    inspection,
    index_by_key,
    order,
    receipt,
    values,
    append_parquet_files,
)


def test_open_order_stays_in_risk_set_through_its_censoring_day(spark):
    orders = [order(took=days) for days in (3, 3, 5, 9)]
    orders += [
        order(placed=add_days(TODAY, -5), took=2, status="Pending"),
        order(placed=add_days(TODAY, -7), took=8),
    ]
    orders += [
        order(took=0),
        order(status="Cancelled"),
        order(placed=TODAY, status="Pending"),
        order(took=None),
    ]
    orders += [
        order(placed=add_days(TODAY, -2), took=None, status="Pending", supplier_id="S2")
    ]
    curves_df = lead_time_survival(create_df(spark, ORDERS, orders), TODAY)
    assert values(curves_df, *curves_df.columns) == [
        ("S1", 3, 6, 2, 0, pytest.approx(2 / 3), 5),
        ("S1", 5, 4, 1, 1, pytest.approx(1 / 2), 5),
        ("S1", 7, 2, 0, 1, pytest.approx(1 / 2), 5),
        ("S1", 9, 1, 1, 0, 0, 5),
        ("S2", 2, 1, 0, 1, 1, None),
    ]


def test_days_without_orders_count_as_zero_demand(spark):
    orders = [
        order(placed=add_days(TODAY, -3), took=2, quantity=8),
        order(placed=TODAY, took=6, quantity=4),
    ]
    orders += [
        order(placed=add_days(TODAY, -4)),
        order(placed=TODAY, status="Cancelled"),
    ]
    orders += [
        order(placed=TODAY, material_name="Nut", quantity=quantity)
        for quantity in (None, -5)
    ]
    orders += [order(placed=TODAY, material_name="Once")]
    result_df = reorder_points(
        create_df(spark, ORDERS, orders), TODAY, days=4, service_factor=2
    )
    demand_stddev = statistics.stdev([8, 0, 0, 4])
    safety_stock = 2 * math.sqrt(4 * demand_stddev**2 + 9 * 8)
    assert index_by_key(result_df, *result_df.columns) == {
        "Bolt": pytest.approx(
            (
                2,
                3,
                demand_stddev,
                4,
                math.sqrt(8),
                safety_stock,
                4 * demand_stddev,
                12 + safety_stock,
            )
        ),
        "Nut": (2, 0, 0, 10, 0, 0, 0, 0),
    }


def test_two_sided_p_value_is_accurate_for_extreme_z_scores(spark):
    rows = (
        spark.range(-600, 600)
        .selectExpr("id / 20 AS z")
        .withColumn("tail", two_sided_p_value("z"))
        .collect()
    )
    for z, p_value in rows:
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=0
        )


def reference_trend_test(rates):
    n = len(rates)
    statistic = sum((b > a) - (b < a) for a, b in combinations(rates, 2))
    tie_correction = sum(t * (t - 1) * (2 * t + 5) for t in Counter(rates).values())
    variance = (n * (n - 1) * (2 * n + 5) - tie_correction) / 18
    z = statistic and (statistic - math.copysign(1, statistic)) / math.sqrt(variance)
    return n, statistic, z, math.erfc(abs(z) / math.sqrt(2))


def test_mann_kendall_matches_pairwise_reference_and_detects_injected_trends(
    spark, tmp_path
):
    rng, inspections, expected = random.Random(1), [], {}
    slopes = {
        "Up": 3,
        "Down": -3,
        "Flat": 0,
        "Short": 3,
        **{f"Noise{n}": 0 for n in range(60)},
    }
    for supplier_id, slope in slopes.items():
        monthly_means = []
        for month in sorted(
            rng.sample(range(30), 11 if supplier_id == "Short" else rng.randint(12, 30))
        ):
            rates_bps = [
                200 + slope * month + rng.randint(0, 12) * (supplier_id != "Flat")
                for _ in range(2)
            ]
            monthly_means.append(round(Fraction(sum(rates_bps), 2)))
            for i, rate_bps in enumerate(rates_bps):
                day = date(2023 + month // 12, month % 12 + 1, 1 + 27 * i)
                inspections += [
                    inspection(
                        f"{supplier_id} {day}",
                        supplier_id,
                        rate_bps / 100,
                        inspection_date=day,
                    )
                ] * (i + 1)
        expected |= (
            {}
            if supplier_id == "Short"
            else {supplier_id: reference_trend_test(monthly_means)}
        )
    rows_by_table = {
        ORDERS: [order(supplier_id, supplier_id=supplier_id) for supplier_id in slopes],
        RECEIPTS: list(map(receipt, slopes, slopes)),
    }
    actual = defect_trend_significance(
        spark,
        append_parquet_files(tmp_path, rows_by_table | {INSPECTIONS: inspections}),
    ).collect()
    ranked_p_values = list(
        enumerate(sorted(result[-1] for result in expected.values()), 1)
    )
    assert len(actual) == len(expected)
    for supplier_id, *trend_stats, _ in actual:
        q_value = min(
            len(expected) * p / rank
            for rank, p in ranked_p_values
            if p >= expected[supplier_id][-1]
        )
        assert trend_stats == pytest.approx(
            [*expected[supplier_id], q_value], rel=1e-10, abs=0
        )
    assert {row[0]: row.trend for row in actual if row.trend != "Unclear"} == {
        "Up": "Worsening",
        "Down": "Improving",
    }


def test_trend_significance_is_empty_without_inspections(spark, empty_dir):
    assert defect_trend_significance(spark, empty_dir).collect() == []
