"""Additive order and contact measures that let multiple reports share a single scan.

Reports built on these measures return the same result for row-level input as for input pre-aggregated with
``sum_by_dimensions``, provided that the dimensions they group by are retained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when, zeroifnull

from provendor.functions.arithmetic import exact_sum
from provendor.functions.measures import (
    is_completed,
    is_late,
    is_on_time,
    is_open,
    is_resolved,
    lead_time,
    truncate_to_month,
)
from provendor.operators.filters import deduplicate_by_key

RESPONSE_TARGET_HOURS = 24

_DIMENSIONS = ("supplier_id", "category", "status", "month", "channel")


def build_order_measures(orders: DataFrame) -> DataFrame:
    """Return per-order measures with the supplier, category, status and month dimensions."""
    completed = is_completed()
    has_positive_lead_time = is_completed("positive")
    lead_days = lead_time().cast("bigint")
    measures = {
        "order_count": lit(1),
        "total_value": col("total_value"),
        "open_orders": _value_or_zero(is_open()),
        "arrived_orders": _value_or_zero(is_completed("arrived")),
        "late_orders": _value_or_zero(is_late()),
        "completed_orders": _value_or_zero(completed),
        "on_time_orders": _value_or_zero(completed & is_on_time()),
        "timed_orders": _value_or_zero(completed & lead_days.isNotNull()),
        "lead_days": _value_or_zero(completed, lead_days),
        "positive_orders": _value_or_zero(has_positive_lead_time),
        "positive_days": _value_or_zero(has_positive_lead_time, lead_days),
        "positive_squares": _value_or_zero(
            has_positive_lead_time, lead_days * lead_days
        ),
    }
    dimensions = ("supplier_id", "category", "status", truncate_to_month("order_date"))
    return orders.select(
        *dimensions, *(measure.alias(name) for name, measure in measures.items())
    )


def build_contact_measures(
    communications: DataFrame, sla_hours: float = RESPONSE_TARGET_HOURS
) -> DataFrame:
    """Return measures for each deduplicated contact with the supplier and channel dimensions.

    A resolved contact with no response time counts as missing the SLA.
    """
    response_hours = when(is_resolved(), col("response_time_hours")).alias(
        "response_hours"
    )
    return deduplicate_by_key(
        communications, "comm_id", "supplier_id", "channel", "resolved", response_hours
    ).select(
        "supplier_id",
        "channel",
        "response_hours",
        lit(1).alias("contact_count"),
        _value_or_zero(is_resolved()).alias("resolved_count"),
        _value_or_zero(isnotnull("response_hours")).alias("timed_count"),
        _value_or_zero(col("response_hours") <= sla_hours).alias("within_sla"),
    )


def sum_by_dimensions(totals: DataFrame, *dimensions: str) -> DataFrame:
    """Group by ``dimensions`` and sum every measure column."""
    aggregations = [
        (name, exact_sum if dtype == "double" else F.sum)
        for name, dtype in totals.dtypes
        if name not in _DIMENSIONS
    ]
    return totals.groupBy(*dimensions).agg(
        *(sum_fn(name).alias(name) for name, sum_fn in aggregations)
    )


def total(measure: str) -> Column:
    """Return an aggregate that sums an integer measure under the same name, or 0 if there are no rows."""
    return zeroifnull(F.sum(measure)).alias(measure)


def mean_lead_time() -> Column:
    """Return an aggregate for the mean lead time of completed orders, or null if there are none."""
    return try_divide(F.sum("lead_days"), F.sum("timed_orders"))


def _value_or_zero(condition: Column, value: Column | int = 1) -> Column:
    return when(condition, value).otherwise(0)
