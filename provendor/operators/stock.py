"""Safety stock and reorder points per material, based on demand and lead time variability."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from provendor.functions.arithmetic import exact_sum, sample_variance
from provendor.functions.measures import is_completed, is_open, lead_time
from provendor.operators.filters import filter_orders, filter_not_null

# Z-score for a 95% service level (no stockout in 95% of order cycles).
SERVICE_FACTOR = 1.645


def reorder_points(
    orders: DataFrame,
    today: date,
    days: int = 365,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute safety stock and reorder points for materials with 2+ completed orders in the ``days`` up to ``today``.

    Daily demand is the sum of positive, non-cancelled order quantities; days without orders count as 0.
    ``steady_safety_stock`` assumes a constant lead time equal to the mean.
    """
    if days < 2:
        raise ValueError("days must be at least 2")
    recent_orders = filter_orders(
        filter_not_null(orders, "material_name"),
        today - timedelta(days=days - 1),
        today,
    )
    lead_days = when(is_completed("training"), lead_time().cast("long"))
    daily_stats = (
        recent_orders.filter(is_open() | is_completed("status"))
        .groupBy("material_name", "order_date")
        .agg(
            exact_sum(greatest("quantity", lit(0.0))).alias("demand"),
            count(lead_days).alias("completed"),
            F.sum(lead_days).alias("total"),
            F.sum(lead_days * lead_days).alias("squares"),
        )
    )
    avg_daily_demand = exact_sum("demand") / days
    order_days = count("*")
    completed_count = F.sum("completed")
    # The between-group sum of squares treats days without orders as a second, all-zero group, so they need no rows.
    between_group_ss = avg("demand") ** 2 * order_days * (days - order_days) / days
    material_stats = daily_stats.groupBy("material_name").agg(
        completed_count.alias("completed_orders"),
        avg_daily_demand.alias("avg_daily_demand"),
        sqrt((var_pop("demand") * order_days + between_group_ss) / (days - 1)).alias(
            "demand_stddev"
        ),
        try_divide(F.sum("total"), completed_count).alias("avg_lead_time"),
        sqrt(sample_variance(completed_count, F.sum("total"), F.sum("squares"))).alias(
            "lead_time_stddev"
        ),
    )
    demand_variance_term = col("avg_lead_time") * col("demand_stddev") ** 2
    lead_time_variance_term = (col("avg_daily_demand") * col("lead_time_stddev")) ** 2
    safety_stock = service_factor * sqrt(demand_variance_term + lead_time_variance_term)
    return material_stats.filter("completed_orders >= 2").withColumns(
        {
            "safety_stock": safety_stock,
            "steady_safety_stock": service_factor * sqrt(demand_variance_term),
            "reorder_point": col("avg_daily_demand") * col("avg_lead_time")
            + safety_stock,
        }
    )
