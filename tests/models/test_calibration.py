"""Test conformal calibration factors against hand-computed values."""

import math

import pytest

from provendor.models.calibration import compute_conformal_factors
from provendor.sources.schemas import ORDERS
from provendor.sources.tables import read_table, write_table
from tests.support.rows import index_by_key


def test_conformal_factor_is_a_quantile_requiring_at_least_19_scores(spark):
    errors = {1: range(18), 2: range(19), 3: [*range(-37, 0), 37, 50, 60]}
    rows = [
        (horizon, f"S{n}", float(error), 2.0)
        for horizon in errors
        for n, error in enumerate(errors[horizon])
    ]
    rows.append((2, "Flat", 99.0, 0.0))
    df = spark.createDataFrame(
        rows, ["horizon", "supplier_id", "actual_lead_time", "width"]
    )
    outcomes = df.selectExpr(
        "*", "0D AS predicted_lead_time_days", "-width AS lower_95", "width AS upper_95"
    )
    factors = index_by_key(
        compute_conformal_factors(outcomes), "horizon", "score_count", "factor"
    )
    assert factors == {1: (18, None), 2: (19, 9), 3: (40, 25)}
