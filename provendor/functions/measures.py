"""Row-level column expressions that all procurement metrics are built from."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc, zeroifnull

from provendor.functions.arithmetic import clip, percent, round_half_even

# Five definitions of a completed order. They agree on clean data and differ where status and dates are inconsistent.
COMPLETION_FILTERS = {
    "status": "status IN ('Delivered', 'Delayed')",
    "arrived": "actual_delivery IS NOT NULL",
    "completed": "status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL",
    "positive": "actual_delivery > order_date",
    "training": "status IN ('Delivered', 'Delayed') AND actual_delivery > order_date",
}


def is_completed(population: str = "completed") -> Column:
    """Return whether an order is completed according to the named filter in ``COMPLETION_FILTERS``."""
    if population not in COMPLETION_FILTERS:
        raise ValueError(
            f"population must be one of {', '.join(COMPLETION_FILTERS)}, not {population!r}"
        )
    return expr(COMPLETION_FILTERS[population])


def is_open() -> Column:
    """Return whether an order is still pending."""
    return expr("status = 'Pending'")


def is_marked_delayed() -> Column:
    """Return whether an order's status is Delayed, regardless of its dates."""
    return expr("status = 'Delayed'")


def is_on_time() -> Column:
    """Return whether an order arrived by its expected date; null (neither on time nor late) if either date is null."""
    return expr("actual_delivery <= expected_delivery")


def is_late() -> Column:
    """Return whether an order arrived after its expected date, breaching the delivery SLA."""
    return expr("actual_delivery > expected_delivery")


def lead_time() -> Column:
    """Return the days from order date to actual delivery."""
    return expr("datediff(actual_delivery, order_date)")


def expected_lead_time() -> Column:
    """Return the days from order date to expected delivery."""
    return expr("datediff(expected_delivery, order_date)")


def delay_days() -> Column:
    """Return the days from expected to actual delivery; negative if early."""
    return expr("datediff(actual_delivery, expected_delivery)")


def receipt_fulfillment() -> Column:
    """Return a receipt's percentage of the ordered quantity, capped so over-delivery cannot offset other shortfalls."""
    return clip(percent("received_quantity", "quantity"), 0.0, 100.0)


def is_failed() -> Column:
    """Return whether a lot failed inspection."""
    return expr("inspection_result = 'Fail'")


def is_resolved() -> Column:
    """Return whether a communication has been resolved."""
    return expr("resolved = 'Yes'")


def expires_within(as_of_date: date, days: int) -> Column:
    """Return whether a contract's end date is between ``as_of_date`` and ``days`` days later, inclusive."""
    return col("end_date").between(as_of_date, as_of_date + timedelta(days=days))


def truncate_to_month(column: str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return trunc(column, "month").alias("month")


def round_kpi(value: Column | str, places: int = 1) -> Column:
    """Round a metric for display on the KPI cards, replacing null with 0."""
    return zeroifnull(round_half_even(value, places))
