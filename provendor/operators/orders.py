"""Order volume, value, fulfilment and backlog."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    lead,
    least,
    lit,
    quarter,
    sequence,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from provendor.functions.arithmetic import exact_sum, percent
from provendor.functions.measures import (
    COMPLETION_FILTERS,
    delay_days,
    expected_lead_time,
    round_kpi,
    is_completed,
    is_late,
    is_on_time,
    is_open,
    lead_time,
    truncate_to_month,
)
from provendor.operators.filters import (
    ALL,
    explode_with_overall,
    filter_not_null,
    deduplicate_by_key,
)
from provendor.operators.joins import lookup, union_by_name
from provendor.operators.ranking import with_share
from provendor.operators.totals import total
from provendor.sources.schemas import CATEGORIES


def delivery_metrics(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return each order's lead times, delay and supplier details. Both flags are false if a delivery date is null."""
    return lookup(orders, suppliers.select("supplier_id", "name", "country")).select(
        "po_id",
        "supplier_id",
        col("name").alias("supplier_name"),
        "country",
        lead_time().alias("lead_time"),
        expected_lead_time().alias("expected_lead_time"),
        delay_days().alias("delay_days"),
        is_on_time().eqNullSafe(True).alias("on_time"),
        is_late().eqNullSafe(True).alias("sla_breach"),
    )


def completed_order_populations(orders: DataFrame) -> DataFrame:
    """Compute the order count, on-time count and mean lead time for each completion filter, in a single scan."""

    def build_metrics(population: str) -> Column:
        in_population = is_completed(population)
        return struct(
            lit(population).alias("population"),
            count_if(in_population).alias("order_count"),
            count_if(in_population & is_on_time()).alias("on_time_orders"),
            avg(when(in_population, lead_time())).alias("avg_lead_time"),
        )

    return orders.agg(
        array(*map(build_metrics, COMPLETION_FILTERS)).alias("populations")
    ).select(inline("populations"))


def order_status_mix(totals: DataFrame) -> DataFrame:
    """Return the order count and share per status from ``build_order_measures``. Status values are not normalized."""
    return with_share(
        filter_not_null(totals, "status").groupBy("status").agg(total("order_count")),
        "order_count",
    )


def monthly_orders(totals: DataFrame) -> DataFrame:
    """Return the order count and booked value for each month that has orders, from ``build_order_measures``."""
    value = zeroifnull(exact_sum("total_value")).alias("total_value")
    return (
        filter_not_null(totals, "month")
        .groupBy("month")
        .agg(total("order_count"), value)
    )


def seasonal_order_ratio(orders: DataFrame, peak_quarter: int = 3) -> DataFrame:
    """Compare the peak quarter's order count with the average of the other three quarters, across all years."""
    is_peak = quarter("order_date") == peak_quarter
    peak_count = count_if(is_peak)
    off_peak_count = count_if(~is_peak)
    return orders.agg(
        peak_count.alias("peak_orders"),
        off_peak_count.alias("other_orders"),
        (off_peak_count / 3).alias("other_quarter_avg"),
        (peak_count / greatest(off_peak_count / 3, lit(1))).alias("peak_ratio"),
    )


def order_fulfillment(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compare received and ordered quantities for each order that has a receipt, and flag short shipments."""
    received = (
        deduplicate_by_key(
            receipts, "receipt_id", "po_id", "received_quantity", "received_date"
        )
        .groupBy("po_id")
        .agg(
            count("*").alias("receipt_count"),
            exact_sum("received_quantity").alias("received_quantity"),
            F.max("received_date").alias("last_received_date"),
        )
    )
    ordered = orders.select(
        "po_id", "supplier_id", col("quantity").alias("ordered_quantity")
    )
    return ordered.join(received, "po_id").withColumns(
        {
            "fulfillment_pct": percent("received_quantity", "ordered_quantity"),
            "is_short": (col("received_quantity") < col("ordered_quantity")).eqNullSafe(
                True
            ),
        }
    )


def order_kpis_by_filter(
    orders: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute order KPIs for every combination of category (including "All") and period (month, year or "All").

    Orders are pre-aggregated by category and month, and only those few rows are exploded into the six grouping sets.
    Distinct suppliers are counted separately, so that no task has to hold per-supplier sums.
    """
    completed = is_completed()
    listed_category = when(col("category").isin(*categories), col("category"))
    dated = filter_not_null(orders, "order_date").withColumn("listed", listed_category)
    monthly = dated.groupBy("listed", truncate_to_month("order_date")).agg(
        count("*").alias("placed"),
        count_if(is_open()).alias("pending"),
        exact_sum("total_value").alias("booked"),
        count_if(completed).alias("completed"),
        count_if(completed & is_on_time()).alias("on_time"),
        F.sum(when(completed, lead_time())).alias("lead_days"),
    )
    periods = explode_with_overall(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy")
    )
    return (
        union_by_name(
            _explode_category_filter(monthly.withColumn("period_label", periods)),
            _count_distinct_suppliers(dated),
        )
        .groupBy("category_filter", "period_label")
        .agg(
            F.sum("placed").alias("order_count"),
            total("supplier_count"),
            F.sum("pending").alias("open_orders"),
            zeroifnull(exact_sum("booked")).alias("total_value"),
            F.sum("completed").alias("completed_orders"),
            round_kpi(percent(F.sum("on_time"), F.sum("completed"))).alias(
                "on_time_pct"
            ),
            round_kpi(try_divide(F.sum("lead_days"), F.sum("completed"))).alias(
                "avg_lead_time"
            ),
        )
    )


def _explode_category_filter(df: DataFrame) -> DataFrame:
    return filter_not_null(
        df.withColumn("category_filter", explode_with_overall(col("listed"))),
        "category_filter",
    )


def _count_distinct_suppliers(orders: DataFrame) -> DataFrame:
    """Count distinct suppliers per category and period, using a bitmask of each supplier's active months per year."""
    year = trunc("order_date", "year").alias("year")
    group_keys = ("category_filter", "period_label")
    month_mask = expr("bit_or(shiftleft(1, month(order_date) - 1))").alias("months")
    exploded = _explode_category_filter(filter_not_null(orders, "supplier_id"))
    yearly = exploded.groupBy("supplier_id", "category_filter", year).agg(month_mask)
    mask_counts = yearly.groupBy("category_filter", "year", "months").count()
    active_months = F.filter(
        sequence(lit(0), lit(11)), lambda month: getbit("months", month) == 1
    )
    labels = transform(
        active_months, lambda month: date_format(add_months("year", month), "yyyy-MM")
    )
    periods = mask_counts.withColumn(
        "period_label", explode(array_append(labels, date_format("year", "yyyy")))
    )
    all_time_suppliers = exploded.select("supplier_id", "category_filter").distinct()
    overall = (
        all_time_suppliers.withColumn("period_label", lit(ALL))
        .groupBy(*group_keys)
        .count()
    )
    return (
        union_by_name(periods, overall)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("supplier_count"))
    )


def open_order_backlog(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Count open and overdue orders per category for each day from ``start`` to ``end``.

    An order is open from its order date through the day before delivery, or indefinitely while Pending, and overdue
    after its expected delivery date. Orders are not exploded into days: each emits a few deltas to its category's
    daily balance, and a running sum over those deltas gives the backlog.
    """
    range_start = lit(start)
    end_exclusive = lit(end + timedelta(days=1))
    close_date = when(is_open(), end_exclusive).otherwise(col("actual_delivery"))
    overdue_date = greatest(
        "order_date", coalesce(date_add("expected_delivery", 1), end_exclusive)
    )

    def build_delta(day: Column | str, opened: int, overdue: int) -> Column:
        clamped_day = least(greatest(day, range_start), end_exclusive)
        return struct(
            clamped_day.alias("day"),
            lit(opened).alias("opened"),
            lit(overdue).alias("overdue"),
        )

    deltas = array(
        # A zero delta ensures that every category's series begins on the start date.
        build_delta(range_start, 0, 0),
        build_delta("order_date", 1, 0),
        # For an on-time order, the +1 and -1 overdue deltas fall on the same day and cancel out.
        build_delta(least(overdue_date, close_date), 0, 1),
        build_delta(close_date, -1, -1),
    )
    daily = (
        filter_not_null(orders, "order_date", "category")
        .filter(is_open() | is_completed("training"))
        .select("category", inline(deltas))
        .groupBy("category", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
        .filter(col("day") < end_exclusive)
    )
    category_window = Window.partitionBy("category").orderBy("day")
    balances = daily.withColumns(
        {
            "open_orders": F.sum("opened").over(category_window),
            "overdue_orders": F.sum("overdue").over(category_window),
            "holds_until": date_sub(
                coalesce(lead("day").over(category_window), end_exclusive), 1
            ),
        }
    )
    backlog_date = explode(sequence("day", "holds_until")).alias("backlog_date")
    return balances.select("category", backlog_date, "open_orders", "overdue_orders")
