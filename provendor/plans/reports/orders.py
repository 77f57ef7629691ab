"""Reports on orders and deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from provendor.operators import deliveries, orders, overview, prices
from provendor.operators.filters import filter_orders
from provendor.operators.totals import build_order_measures
from provendor.plans.scope import ALL_HISTORY, DEFAULT_SCOPE, Scope
from provendor.sources.statements import run_sql
from provendor.sources.tables import Tables

ELECTRONICS_2025 = Scope(date(2025, 1, 1), date(2025, 12, 31), "Electronics")

# Each parameter is bound once and referenced by alias. A null value, or a category of All or "", disables its filter.
FILTERED_ORDERS = """
SELECT o.po_id, o.supplier_id, s.name, s.country, o.order_date, o.status, o.total_value
FROM (SELECT *, CAST(? AS date) AS first_day, CAST(? AS date) AS last_day, CAST(? AS string) AS wanted
      FROM purchase_orders) AS o
LEFT JOIN suppliers AS s ON s.supplier_id = o.supplier_id
WHERE (first_day IS NULL OR o.order_date >= first_day)
  AND (last_day IS NULL OR o.order_date <= last_day)
  AND (wanted IS NULL OR wanted IN ('All', '') OR o.category = wanted)
"""


def executive_kpis(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the six KPIs for the executive overview."""
    tables = Tables.read(spark, data_dir)
    return overview.executive_kpis(
        tables.suppliers,
        build_order_measures(scope.orders(tables)),
        tables.inspections,
        tables.contracts,
        scope.today,
    )


def sql_filtered_orders(
    spark: SparkSession, data_dir: str, scope: Scope = ELECTRONICS_2025
) -> DataFrame:
    """Return the orders in scope joined to their suppliers, using parameterised SQL."""
    return run_sql(
        spark, data_dir, FILTERED_ORDERS, [scope.start, scope.end, scope.category]
    )


def order_delivery_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return each order's lead times, delay, on-time and SLA breach flags, and supplier details."""
    tables = Tables.read(spark, data_dir)
    return orders.delivery_metrics(scope.orders(tables), tables.suppliers)


def completed_order_populations(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Compare the five definitions of a completed order, to explain discrepancies between reports."""
    return orders.completed_order_populations(
        scope.orders(Tables.read(spark, data_dir))
    )


def order_status_mix(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the count and share of orders in each status."""
    return orders.order_status_mix(
        build_order_measures(scope.orders(Tables.read(spark, data_dir)))
    )


def monthly_orders(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the order count and booked value per month."""
    return orders.monthly_orders(
        build_order_measures(scope.orders(Tables.read(spark, data_dir)))
    )


def seasonal_order_ratio(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return Q3 (July to September) order volume relative to the other quarters."""
    return orders.seasonal_order_ratio(scope.orders(Tables.read(spark, data_dir)))


def order_fulfillment(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Compare received and ordered quantities per order, to find short shipments."""
    tables = Tables.read(spark, data_dir)
    return orders.order_fulfillment(scope.orders(tables), tables.receipts)


def supplier_cost_variance(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return each supplier's price deviation from its baseline."""
    tables = Tables.read(spark, data_dir)
    return prices.supplier_cost_variance(scope.orders(tables), tables.suppliers)


def monthly_price_drift(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return monthly price drift from supplier baselines, to help time renegotiations."""
    tables = Tables.read(spark, data_dir)
    return prices.monthly_price_drift(scope.orders(tables), tables.suppliers)


def order_kpis_by_filter(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Precompute order KPIs for every selectable category and period, so changing a filter needs no rescan."""
    return orders.order_kpis_by_filter(
        scope.orders_of_any_category(Tables.read(spark, data_dir))
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return daily open and overdue orders per category over the date range, including orders placed before it."""
    category_orders = filter_orders(
        Tables.read(spark, data_dir).orders, category=scope.category
    )
    return orders.open_order_backlog(category_orders, *scope.closed_range())


def top_on_time_suppliers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ten suppliers with the highest on-time delivery rate."""
    tables = Tables.read(spark, data_dir)
    return deliveries.top_on_time_suppliers(
        build_order_measures(scope.orders(tables)), tables.suppliers
    )


def top_sla_breaches(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the fifteen suppliers with the most late deliveries."""
    tables = Tables.read(spark, data_dir)
    return deliveries.top_sla_breaches(
        build_order_measures(scope.orders(tables)), tables.suppliers
    )


def top_suppliers_by_volume(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return the five suppliers with the most completed orders, which are selected for lead-time forecasting."""
    return deliveries.top_suppliers_by_volume(
        scope.orders(Tables.read(spark, data_dir))
    )


def breach_concentration(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Measure the concentration of late deliveries among suppliers."""
    return deliveries.breach_concentration(scope.orders(Tables.read(spark, data_dir)))


def breach_streaks(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return streaks of three or more consecutive late deliveries, which warrant a contract review."""
    return deliveries.breach_streaks(scope.orders(Tables.read(spark, data_dir)))


def approx_material_sourcing(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Estimate distinct counts of suppliers and late suppliers per material, to guide dual sourcing."""
    return deliveries.material_sourcing(scope.orders(Tables.read(spark, data_dir)))
