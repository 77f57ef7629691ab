"""Quality metrics for received goods.

The ``traced`` argument is the output of ``joins.join_inspections_to_orders``: inspections joined to their orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_format,
    desc,
    explode,
    first,
    flatten,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    month,
    quarter,
    regr_r2,
    regr_slope,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    try_element_at,
    try_multiply,
    when,
    year,
    zeroifnull,
)

from provendor.functions.arithmetic import (
    exact_mean,
    exact_sum,
    percent,
    round_half_even,
    zero_if_tiny,
)
from provendor.functions.measures import delay_days, is_failed, truncate_to_month
from provendor.operators.filters import filter_not_null
from provendor.operators.ranking import with_share
from provendor.operators.trends import mann_kendall, with_q_values
from provendor.sources.scratch import stage

# Defect rate thresholds, in percent. A lot is unacceptable above the first and critical above the second.
ACCEPTABLE_DEFECT_RATE = 5
CRITICAL_DEFECT_RATE = 10


def defect_vs_delay(traced: DataFrame) -> DataFrame:
    """Return each inspection's defect rate and order delay, for orders with both delivery dates."""
    return filter_not_null(traced, "expected_delivery", "actual_delivery").select(
        "inspection_id",
        "po_id",
        "supplier_id",
        "category",
        "quantity",
        "inspection_date",
        "defect_rate_pct",
        delay_days().alias("delay_days"),
    )


def defect_histogram(
    traced: DataFrame,
    width: int = 2,
    acceptable: float = ACCEPTABLE_DEFECT_RATE,
    critical: float = CRITICAL_DEFECT_RATE,
) -> DataFrame:
    """Count inspections per defect rate bin, in total and above each threshold. Bins include their lower bound."""
    rate = col("defect_rate_pct")
    return (
        filter_not_null(traced, "defect_rate_pct")
        .groupBy(try_multiply(floor(rate / width), lit(width)).alias("bin_start"))
        .agg(
            count("*").alias("inspection_count"),
            count_if(rate > acceptable).alias("above_acceptable"),
            count_if(rate > critical).alias("above_critical"),
        )
    )


def inspection_result_mix(traced: DataFrame) -> DataFrame:
    """Return the count and share of each inspection result, as recorded by the inspectors."""
    by_result = filter_not_null(traced, "inspection_result").groupBy(
        "inspection_result"
    )
    return with_share(
        by_result.agg(count("*").alias("inspection_count")), "inspection_count"
    )


def supplier_rejection_rate(traced: DataFrame) -> DataFrame:
    """Return the percentage of failed inspections per supplier."""
    return (
        filter_not_null(traced, "supplier_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("inspection_count"),
            count_if(is_failed()).alias("failed_count"),
        )
        .withColumn("rejection_rate_pct", percent("failed_count", "inspection_count"))
    )


def defect_heatmap(traced: DataFrame, suppliers: DataFrame, k: int = 15) -> DataFrame:
    """Return a dense grid of mean defect rate per inspection month for the top ``k`` supplier names by defect rate.

    Suppliers that share a name are combined into one heatmap row. Empty cells are filled with 0.
    """
    monthly = (
        filter_not_null(defect_vs_delay(traced), "defect_rate_pct", "supplier_id")
        .groupBy("supplier_id", truncate_to_month("inspection_date"))
        .agg(
            count("*").alias("inspections"),
            exact_sum("defect_rate_pct").alias("rate_total"),
        )
        .join(
            filter_not_null(suppliers, "name").select("supplier_id", "name"),
            "supplier_id",
        )
    )
    inspection_count = F.sum("inspections")
    mean_rate = exact_mean("rate_total", count=F.sum("inspections"))
    overall_rates = monthly.groupBy("name").agg(mean_rate.alias("overall_defect_rate"))
    worst_suppliers = overall_rates.orderBy(desc("overall_defect_rate"), "name").limit(
        k
    )
    month_entry = when(isnotnull("month"), struct("month", "cell"))
    heatmap_rows = (
        monthly.join(broadcast(worst_suppliers), "name")
        .groupBy("name", "overall_defect_rate", "month")
        .agg(
            struct(inspection_count.alias("size"), mean_rate.alias("rate")).alias(
                "cell"
            )
        )
        .groupBy("name", "overall_defect_rate")
        .agg(map_from_entries(collect_list(month_entry)).alias("line"))
    )
    # At most k rows remain, so collecting their months over an unpartitioned window is safe.
    months = array_distinct(
        flatten(collect_list(map_keys("line")).over(Window.partitionBy()))
    )
    grid = (
        heatmap_rows.limit(k)
        .withColumn("months", months)
        .withColumn("month", explode("months"))
    )
    cell = try_element_at("line", "month")
    return grid.select(
        "name",
        "month",
        zeroifnull(cell["size"]).alias("inspection_count"),
        zeroifnull(cell["rate"]).alias("avg_defect_rate"),
        "overall_defect_rate",
    )


def pivot_defect_heatmap(grid: DataFrame) -> DataFrame:
    """Pivot ``defect_heatmap`` to one row per name and one yyyy-MM column per month, highest defect rate first."""
    cells = stage(grid.withColumn("month", date_format("month", "yyyy-MM")))
    pivoted = (
        cells.groupBy("name", "overall_defect_rate")
        .pivot("month")
        .agg(first("avg_defect_rate"))
    )
    return pivoted.orderBy(desc("overall_defect_rate"), "name")


def defect_by_category(traced: DataFrame) -> DataFrame:
    """Return each category's mean defect rate (overall, late and on time) and the defect-delay correlation."""
    rate = col("defect_rate_pct")
    delay = col("delay_days")
    both_vary = (F.min(rate) < F.max(rate)) & (F.min(delay) < F.max(delay))
    # Spark's built-in corr fails on a constant column in ANSI mode.
    correlation = try_divide(
        covar_pop(rate, delay), stddev_pop(rate) * stddev_pop(delay)
    )
    return (
        filter_not_null(defect_vs_delay(traced), "defect_rate_pct", "category")
        .groupBy("category")
        .agg(
            count("*").alias("inspection_count"),
            exact_mean(rate).alias("avg_defect_rate"),
            exact_mean(when(delay > 0, rate)).alias("late_defect_rate"),
            exact_mean(when(delay <= 0, rate)).alias("on_time_defect_rate"),
            when(both_vary, zero_if_tiny(correlation)).alias("delay_correlation"),
        )
    )


def monthly_defect_rates(traced: DataFrame) -> DataFrame:
    """Return the mean defect ``rate`` per supplier and month, for months with inspections."""
    valid = filter_not_null(traced, "supplier_id", "inspection_date", "defect_rate_pct")
    return valid.groupBy("supplier_id", truncate_to_month("inspection_date")).agg(
        exact_mean("defect_rate_pct").alias("rate")
    )


def supplier_defect_trend(traced: DataFrame) -> DataFrame:
    """Fit a least-squares line to each supplier's monthly mean defect rates. Slopes are percentage points per month."""
    monthly_rates = monthly_defect_rates(traced).withColumn(
        "position", 12 * year("month") + month("month")
    )
    rate_varies = F.max("rate") - F.min("rate") > 1e-9
    trends = monthly_rates.groupBy("supplier_id").agg(
        count("*").cast("int").alias("month_count"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        zero_if_tiny(regr_slope("rate", "position")).alias("slope"),
        when(rate_varies, zero_if_tiny(regr_r2("rate", "position"))).alias("r_squared"),
    )
    return trends.filter("month_count >= 2")


def defect_trend_significance(
    traced: DataFrame, min_months: int = 12, max_fdr: float = 0.05
) -> DataFrame:
    """Classify each supplier's ``trend`` with a Mann-Kendall test on its monthly defect rates, rounded to two decimals.

    Testing thousands of suppliers yields many false positives, so the false discovery rate is controlled at
    ``max_fdr``: the trend is Unclear when the q-value exceeds it.
    """
    monthly_rates = monthly_defect_rates(traced).withColumn(
        "rate", round_half_even("rate", 2)
    )
    test_results = with_q_values(
        mann_kendall(monthly_rates, "supplier_id", "month", "rate", min_months),
        "supplier_id",
    )
    direction = when(col("s_statistic") < 0, "Improving").otherwise("Worsening")
    trend = when(col("q_value") > max_fdr, "Unclear").otherwise(direction)
    return test_results.withColumnRenamed("points", "month_count").withColumn(
        "trend", trend
    )


def defect_type_shift(traced: DataFrame) -> DataFrame:
    """Return each defect type's current and previous quarterly share of a category's inspections with a defect type.

    The previous share is 0 if that quarter had only other defect types, and null if it had none.
    """
    counts = (
        filter_not_null(traced, "category", "inspection_date", "defect_type")
        .groupBy(
            "category",
            trunc("inspection_date", "quarter").alias("quarter_start"),
            "defect_type",
        )
        .agg(count("*").alias("inspection_count"))
    )
    previous_quarter = Window.orderBy(
        4 * year("quarter_start") + quarter("quarter_start")
    ).rangeBetween(-1, -1)
    total = F.sum("inspection_count")
    current_total = total.over(Window.partitionBy("category", "quarter_start"))
    previous_total = total.over(previous_quarter.partitionBy("category"))
    previous_count = zeroifnull(
        total.over(previous_quarter.partitionBy("category", "defect_type"))
    )
    # Repartition by category so that all three windows share one shuffle.
    return counts.repartition("category").withColumns(
        {
            "share_pct": percent("inspection_count", current_total),
            "previous_share_pct": percent(previous_count, previous_total),
        }
    )
