"""Calibration of prediction intervals using split conformal prediction (Lei et al., 2018).

A model's own intervals treat its fitted coefficients as known, so they are too narrow on short series. Each absolute
backtest error is divided by its interval's half-width to give a nonconformity score. Scores are pooled across suppliers
per horizon, and an upper quantile becomes the scale factor for that horizon's intervals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, count_if

from provendor.functions.arithmetic import percent
from provendor.operators.filters import filter_not_null
from provendor.operators.ranking import sort_into_range_partitions, with_row_number

COVERAGE_PERCENT = 95


def with_half_width(forecasts: DataFrame) -> DataFrame:
    """Add the ``half_width`` of the prediction interval."""
    return forecasts.withColumn("half_width", (col("upper_95") - col("lower_95")) / 2)


def compute_conformal_factors(
    outcomes: DataFrame, coverage_percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Compute ``score_count`` and ``factor`` per ``horizon`` from the output of ``forecasts.backtest_outcomes``.

    For n scores, the factor is the score at rank ``ceil(coverage_percent * (n + 1) / 100)``, or null if that exceeds n.
    The quantile is exact and uses a range-partitioned sort; the unpartitioned window has only one row per horizon.
    """
    score = F.abs(col("actual_lead_time") - col("predicted_lead_time_days")) / col(
        "half_width"
    )
    scores = (
        with_half_width(outcomes).filter("half_width > 0").withColumn("factor", score)
    )
    sort_cols = ("horizon", "factor", "supplier_id")
    sorted_scores = sort_into_range_partitions(scores.select(*sort_cols), *sort_cols)
    n = col("score_count")
    target_rank = (
        F.sum(n).over(Window.orderBy("horizon"))
        - n
        + ceil(coverage_percent * (n + 1) / 100)
    )
    targets = (
        sorted_scores.groupBy("horizon")
        .agg(count("*").alias("score_count"))
        .withColumn("place", target_rank)
    )
    factors = (
        with_row_number(sorted_scores)
        .join(broadcast(targets), ["horizon", "place"])
        .select("horizon", "factor")
    )
    return targets.join(factors, "horizon", "left").drop("place")


def with_calibrated_bounds(forecasts: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``half_width``, the horizon's ``factor`` and the calibrated bounds, which are null if either is null."""
    joined = with_half_width(forecasts).join(
        broadcast(factors.select("horizon", "factor")), "horizon", "left"
    )
    predicted = col("predicted_lead_time_days")
    margin = col("factor") * col("half_width")
    return joined.withColumns(
        {"calibrated_lower": predicted - margin, "calibrated_upper": predicted + margin}
    )


def compute_interval_coverage(calibrated: DataFrame) -> DataFrame:
    """Compute coverage per horizon before and after calibration, over outcomes that have calibrated bounds."""
    actual = col("actual_lead_time")
    forecast_count = count("*")
    covered_before = actual.between(col("lower_95"), col("upper_95"))
    covered_after = actual.between(col("calibrated_lower"), col("calibrated_upper"))
    return (
        filter_not_null(calibrated, "actual_lead_time", "calibrated_lower")
        .groupBy("horizon")
        .agg(
            forecast_count.alias("forecast_count"),
            percent(count_if(covered_before), forecast_count).alias(
                "coverage_before_pct"
            ),
            percent(count_if(covered_after), forecast_count).alias(
                "coverage_after_pct"
            ),
        )
    )
