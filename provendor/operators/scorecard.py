"""Supplier comparison views built from ``profiles``, the output of ``risk.build_supplier_profiles``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    rint,
    sqrt,
    when,
    zeroifnull,
)

from provendor.functions.arithmetic import (
    clip,
    exact_mean,
    exact_sum,
    percent,
    round_half_even,
    sample_variance,
    round_float_error,
    zero_if_tiny,
)
from provendor.functions.measures import expires_within, round_kpi, is_open
from provendor.operators.communications import stale_communications
from provendor.operators.contracts import EXPIRY_WARNING_DAYS
from provendor.operators.filters import explode_with_overall, filter_not_null
from provendor.operators.joins import union_by_name
from provendor.operators.prices import cost_variance
from provendor.operators.ranking import (
    sort_into_range_partitions,
    top_k,
    with_row_number,
)
from provendor.operators.risk import with_risk_label
from provendor.sources.schemas import CATEGORIES
from provendor.sources.scratch import checkpoint

# Default chart values for missing data.
_DEFAULT_RESPONSE_HOURS = 48
_DEFAULT_FULFILLMENT = 90
_DEFAULT_SPEND = 100_000
_EMPTY_CATEGORY_RATING = 70

# Radar axes with the same benchmark for every category.
_FIXED_BENCHMARKS = {
    "responsiveness": 60.0,
    "cost_compliance": 65.0,
    "fulfillment": 90.0,
}

# Pages up to this row number use a top-k result held in a single task. Later pages require a global sort.
_MAX_TOP_K = 10_000


def supplier_scorecard(profiles: DataFrame) -> DataFrame:
    """Build the scorecard table. Mean lead time covers delivered orders of any status and is 0 if there are none."""
    return profiles.select(
        "supplier_id",
        "name",
        "category",
        "country",
        "on_time_rate",
        "avg_defect_rate",
        round_kpi("any_status_lead_time").alias("avg_lead_time"),
        "risk_score",
        "risk_label",
    )


def get_scorecard_page(
    scorecard: DataFrame,
    condition: Column | str,
    order_by: Sequence[Column | str],
    page: int,
    size: int = 10,
) -> DataFrame:
    """Return a page (1-based) of the filtered, sorted scorecard, breaking ties by ascending supplier ID."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    filtered = checkpoint(scorecard.filter(condition))
    end_row = page * size
    if end_row <= _MAX_TOP_K:
        ranked = top_k(filtered, end_row, *order_by, "supplier_id")
    else:
        ranked = with_row_number(
            sort_into_range_partitions(filtered, *order_by, "supplier_id")
        )
    return ranked.filter(col("place").between(end_row - size + 1, end_row)).select(
        col("place").cast("bigint"),
        filtered.groupBy().count().scalar().alias("matching_rows"),
        *scorecard.columns,
    )


def supplier_radar(profiles: DataFrame) -> DataFrame:
    """Compute each supplier's rating on the five radar chart axes.

    The cost axis is derived from the risk score, not from prices; see ``prices.supplier_cost_variance`` for those.
    """
    response_hours = coalesce("avg_response_hours", lit(_DEFAULT_RESPONSE_HOURS))
    fulfillment_pct = least(
        percent(zeroifnull("quantity_received"), "quantity_ordered"), lit(100)
    )
    return profiles.select(
        "supplier_id",
        col("on_time_rate").alias("delivery"),
        _quality_rating(col("avg_defect_rate")).alias("quality"),
        clip(100 - 1.5 * response_hours, 0, 100).alias("responsiveness"),
        (100 - F.abs(col("risk_score") - 50)).alias("cost_compliance"),
        when(col("quantity_ordered") > 0, fulfillment_pct)
        .otherwise(_DEFAULT_FULFILLMENT)
        .alias("fulfillment"),
    )


def find_supplier(
    profiles: DataFrame,
    supplier_id: str | None = None,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Look up one profile by ID, falling back to name and category, then name alone. Ties go to the lowest ID."""
    name_matches = col("name") == name
    match_priority = (
        when(col("supplier_id") == supplier_id, 1)
        .when(name_matches & (col("category") == category), 2)
        .when(name_matches, 3)
    )
    return (
        profiles.filter(match_priority.isNotNull())
        .orderBy(match_priority, "supplier_id")
        .limit(1)
    )


def category_benchmark(
    profiles: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute the average supplier's radar ratings per category, including any ``categories`` without suppliers."""
    single_row = profiles.sparkSession.range(1, numPartitions=1)
    required_categories = single_row.select(
        explode(lit(list(categories))).alias("category")
    )
    suppliers = filter_not_null(profiles, "category").select(
        "category", "supplier_id", "on_time_rate", "avg_defect_rate"
    )
    supplier_count = count("supplier_id")
    ratings = {
        "delivery": exact_mean("on_time_rate"),
        "quality": _quality_rating(exact_mean("avg_defect_rate")),
    }
    return (
        union_by_name(suppliers, required_categories)
        .groupBy("category")
        .agg(
            supplier_count.alias("supplier_count"),
            *(
                when(supplier_count > 0, mean)
                .otherwise(_EMPTY_CATEGORY_RATING)
                .alias(axis)
                for axis, mean in ratings.items()
            ),
            *(lit(rating).alias(axis) for axis, rating in _FIXED_BENCHMARKS.items()),
        )
    )


def performance_ranking(profiles: DataFrame) -> DataFrame:
    """Rank all suppliers from worst to best by a weighted score of delivery, quality and risk."""
    scores = profiles.select("supplier_id", "name", "risk_label", _performance_score())
    ranked = with_row_number(
        sort_into_range_partitions(scores, "performance_score", "supplier_id")
    )
    return ranked.select(
        "supplier_id", "place", "name", "risk_label", "performance_score"
    )


def supplier_quadrants(
    profiles: DataFrame, good_on_time: float = 85, good_defect_rate: float = 5
) -> DataFrame:
    """Assign each supplier a quadrant by delivery and quality, with bubble area proportional to total booked spend."""
    meets_delivery_target = col("on_time_rate") >= good_on_time
    meets_quality_target = col("avg_defect_rate") <= good_defect_rate
    quadrant = (
        when(meets_delivery_target & meets_quality_target, "Champions")
        .when(meets_quality_target, "Delivery Risk")
        .when(meets_delivery_target, "Quality Risk")
        .otherwise("Critical")
    )
    spend = coalesce("spend", lit(_DEFAULT_SPEND))
    return profiles.select(
        "supplier_id",
        "name",
        "on_time_rate",
        "avg_defect_rate",
        "risk_label",
        quadrant.alias("quadrant"),
        spend.alias("spend"),
        when(spend >= 0, sqrt(spend) / 80).alias("bubble_size"),
    )


def risk_profile(profiles: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, range and quartiles of risk scores, per label and overall.

    Scores have two decimal places, so all statistics come from a frequency table of at most 10,001 rows per label.
    """
    frequencies = profiles.groupBy("risk_label", "risk_score").agg(
        count("*").alias("suppliers")
    )
    frequency = col("suppliers")
    scaled_score = rint(col("risk_score") * 100)
    supplier_count = F.sum(frequency)
    score_sum = F.sum(frequency * scaled_score)
    sum_of_squares = F.sum(frequency * scaled_score * scaled_score)
    quartiles = percentile("risk_score", [0.25, 0.5, 0.75], frequency)
    return (
        frequencies.withColumn("risk_label", explode_with_overall(col("risk_label")))
        .groupBy("risk_label")
        .agg(
            supplier_count.alias("supplier_count"),
            (score_sum / (100 * supplier_count)).alias("mean_score"),
            (
                sqrt(sample_variance(supplier_count, score_sum, sum_of_squares)) / 100
            ).alias("stddev_score"),
            F.min("risk_score").alias("min_score"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("median"),
            quartiles[2].alias("q3"),
            F.max("risk_score").alias("max_score"),
        )
    )


def supplier_kpi_sheet(
    profiles: DataFrame, contracts: DataFrame, communications: DataFrame, today: date
) -> DataFrame:
    """Compute the twelve procurement KPIs for each supplier in ``profiles``."""
    expiring_contracts = contracts.filter(expires_within(today, EXPIRY_WARNING_DAYS))
    expiring_counts = expiring_contracts.groupBy("supplier_id").agg(
        count("*").alias("expiring_contracts")
    )
    stale_counts = stale_communications(communications, today)
    enriched_profiles = profiles.join(expiring_counts, "supplier_id", "left").join(
        stale_counts, "supplier_id", "left"
    )
    return enriched_profiles.select(
        "supplier_id",
        "on_time_rate",
        "avg_lead_time_days",
        "lead_time_variance",
        "rejection_rate_pct",
        _performance_score(),
        zero_if_tiny(cost_variance(col("avg_unit_price"))).alias(
            "avg_cost_variance_pct"
        ),
        "response_time_avg_hours",
        "sla_breach_count",
        "po_fulfillment_rate",
        *(
            zeroifnull(column).alias(column)
            for column in ("expiring_contracts", "open_orders", "stale_count")
        ),
    )


def open_orders_by_risk(
    profiles: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Aggregate the count, value and overdue count of Pending orders by supplier risk label.

    Orders with an inactive, unknown or null supplier are grouped under Inactive.
    """
    supplier_stats = (
        orders.filter(is_open())
        .groupBy("supplier_id")
        .agg(
            count("*").alias("pending"),
            count_if(col("expected_delivery") < today).alias("overdue"),
            exact_sum("total_value").alias("booked"),
        )
    )
    return (
        with_risk_label(supplier_stats, profiles)
        .groupBy("risk_label")
        .agg(
            count("supplier_id").alias("supplier_count"),
            F.sum("pending").alias("open_orders"),
            F.sum("overdue").alias("overdue_orders"),
            zeroifnull(exact_sum("booked")).alias("open_value"),
        )
    )


def _quality_rating(defect_rate: Column) -> Column:
    return greatest(100 - 5 * defect_rate, lit(0))


def _performance_score() -> Column:
    weighted_sum = expr(
        "0.3 * on_time_rate + 0.3 * (100 - avg_defect_rate) + 0.4 * (100 - risk_score)"
    )
    return round_half_even(round_float_error(weighted_sum), 1).alias(
        "performance_score"
    )
