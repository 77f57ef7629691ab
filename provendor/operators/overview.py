"""Single-row portfolio summaries. Each table is aggregated separately and combined as a scalar subquery."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, when

from provendor.functions.arithmetic import exact_mean, percent
from provendor.functions.measures import (
    expires_within,
    round_kpi,
    is_completed,
    is_marked_delayed,
    is_on_time,
    is_open,
    lead_time,
)
from provendor.operators.contracts import EXPIRY_WARNING_DAYS
from provendor.operators.filters import filter_active_suppliers, deduplicate_by_key
from provendor.operators.totals import mean_lead_time, total


def executive_kpis(
    suppliers: DataFrame,
    totals: DataFrame,
    inspections: DataFrame,
    contracts: DataFrame,
    today: date,
    warning_days: int = EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Compute the six executive KPIs. Order filters affect only the three derived from ``build_order_measures``."""
    delivery_kpis = totals.agg(
        round_kpi(percent(F.sum("on_time_orders"), F.sum("completed_orders"))).alias(
            "on_time_pct"
        ),
        round_kpi(mean_lead_time()).alias("avg_lead_time"),
        total("open_orders"),
    )
    quality_kpi = deduplicate_by_key(
        inspections, "inspection_id", "defect_rate_pct"
    ).agg(round_kpi(exact_mean("defect_rate_pct")))
    return delivery_kpis.select(
        _row_count(filter_active_suppliers(suppliers)).alias("active_suppliers"),
        "on_time_pct",
        "avg_lead_time",
        quality_kpi.scalar().alias("avg_defect_rate"),
        "open_orders",
        _row_count(contracts.filter(expires_within(today, warning_days))).alias(
            "expiring_contracts"
        ),
    )


def portfolio_summary(
    suppliers: DataFrame, orders: DataFrame, anomaly_flags: DataFrame
) -> DataFrame:
    """Compute all-time portfolio totals. Completion depends only on status; undated orders count as not on time."""
    completed = is_completed("status")
    delivery_kpis = orders.agg(
        count_if(completed).alias("completed_purchase_orders"),
        round_kpi(_on_time_pct(completed), 2).alias("on_time_delivery_pct"),
        round_kpi(avg(when(completed, lead_time())), 2).alias("average_lead_time_days"),
        count_if(is_open()).alias("open_purchase_orders"),
        count_if(is_marked_delayed()).alias("delayed_orders"),
    )
    return delivery_kpis.select(
        _row_count(filter_active_suppliers(suppliers)).alias("active_suppliers"),
        "*",
        _row_count(anomaly_flags.filter("is_anomaly = 1")).alias("anomaly_count"),
    )


def _on_time_pct(completed: Column) -> Column:
    return percent(count_if(completed & is_on_time()), count_if(completed))


def _row_count(df: DataFrame) -> Column:
    return df.groupBy().count().scalar()
