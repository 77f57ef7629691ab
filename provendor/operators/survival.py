"""Survival analysis of lead times, including open orders.

Averaging only delivered orders underestimates lead time when a supplier's slowest orders are still open. The
Kaplan-Meier (1958) estimator treats open orders as right-censored at their current age.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, exp, log1p, when

from provendor.functions.measures import is_completed, is_open
from provendor.operators.filters import filter_not_null

# 0.5 plus a tolerance for floating-point error when the true survival probability is exactly 0.5.
_MEDIAN_SURVIVAL_THRESHOLD = 0.500000001


def lead_time_survival(orders: DataFrame, today: date) -> DataFrame:
    """Estimate, per supplier, the probability an order is undelivered after each observed duration, and the median.

    Orders that are Pending or delivered after ``today`` are censored and remain at risk on their last day. The median
    duration is null if survival never falls to 0.5. The windows process one row per supplier and duration.
    """
    eligible_orders = filter_not_null(orders, "supplier_id").filter(
        (col("order_date") < today) & (is_open() | is_completed("training"))
    )
    is_censored = is_open() | (col("actual_delivery") > today)
    duration = datediff(
        when(is_censored, today).otherwise(col("actual_delivery")), "order_date"
    )
    counts = eligible_orders.groupBy(
        "supplier_id", duration.alias("duration_days")
    ).agg(
        count_if(~is_censored).alias("delivered_orders"),
        count_if(is_censored).alias("open_orders"),
    )
    supplier_window = Window.partitionBy("supplier_id")
    running_window = supplier_window.orderBy("duration_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exit_count = col("delivered_orders") + col("open_orders")
    delivered_count = col("delivered_orders")
    at_risk = (
        F.sum(exit_count).over(supplier_window)
        - F.sum(exit_count).over(running_window)
        + exit_count
    )
    # Survival can reach 0 only at a supplier's longest duration.
    cumulative_product = exp(
        F.sum(log1p(-delivered_count / col("at_risk"))).over(running_window)
    )
    survival = when(delivered_count < col("at_risk"), cumulative_product).otherwise(0.0)
    median = F.min(
        when(col("survival") <= _MEDIAN_SURVIVAL_THRESHOLD, col("duration_days"))
    ).over(supplier_window)
    risk_sets = counts.select(
        "supplier_id",
        "duration_days",
        at_risk.alias("at_risk"),
        delivered_count,
        "open_orders",
    )
    return risk_sets.withColumn("survival", survival).withColumn("median_days", median)
