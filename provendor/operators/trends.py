"""Trend significance tests for many time series, with multiple-testing correction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sign,
    size,
    sort_array,
    struct,
    transform,
)

from provendor.functions.normal import two_sided_p_value
from provendor.operators.ranking import (
    sort_into_range_partitions,
    with_row_number,
    with_running_min,
)


def mann_kendall(
    df: DataFrame, key_col: str, time_col: str, value_col: str, min_points: int
) -> DataFrame:
    """Run the Mann-Kendall trend test (Mann, 1945) on each series with at least ``min_points`` observations.

    Returns ``key_col``, the number of ``points``, ``s_statistic``, ``z_score`` corrected for ties and continuity,
    and the two-sided ``p_value``. Each series is collected into one row, so ``time_col`` should be a calendar unit.
    """
    series = df.groupBy(key_col).agg(
        sort_array(collect_list(struct(time_col, value_col)))[value_col].alias("values")
    )
    n = size("values")

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term)

    def sum_pairwise_signs(current: Column, index: Column) -> Column:
        return sum_array(
            transform(
                F.slice("values", 1, index),
                lambda earlier: sign(current - earlier).cast("long"),
            )
        )

    def compute_tie_correction(value: Column) -> Column:
        tie_count = size(F.filter("values", lambda other: other == value)).cast("long")
        return (tie_count - 1) * (2 * tie_count + 5)

    variance = (
        n.cast("long") * (n - 1) * (2 * n + 5)
        - sum_array(transform("values", compute_tie_correction))
    ) / 18
    s_statistic = sum_array(transform("values", sum_pairwise_signs))
    series_stats = series.filter(n >= min_points).withColumns(
        {"s_statistic": s_statistic, "variance": variance}
    )
    z_score = expr(
        "if(s_statistic = 0, 0D, (s_statistic - sign(s_statistic)) / sqrt(variance))"
    ).alias("z_score")
    test_results = series_stats.select(
        key_col, n.alias("points"), "s_statistic", z_score
    )
    return test_results.withColumn("p_value", two_sided_p_value("z_score"))


def with_q_values(test_results: DataFrame, key_col: str) -> DataFrame:
    """Add a ``q_value`` for each ``p_value`` (Benjamini and Hochberg, 1995). ``key_col`` must be unique.

    Selecting tests with a q-value at or below a threshold controls the false discovery rate at that threshold.
    """
    sorted_results = sort_into_range_partitions(test_results, desc("p_value"), key_col)
    num_tests = sorted_results.count()
    scaled = with_row_number(sorted_results).withColumn(
        "scaled", num_tests * col("p_value") / (num_tests + 1 - col("place"))
    )
    return with_running_min(scaled, "scaled", "q_value").drop("place", "scaled")
