"""Lead-time reports and inputs for the lead-time models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from provendor.models import order_features
from provendor.operators import lead_times, stock, survival
from provendor.operators.filters import ALL
from provendor.operators.totals import build_order_measures
from provendor.plans.scope import ALL_HISTORY, DEFAULT_SCOPE, DEFAULT_TODAY, Scope
from provendor.sources.schemas import CATEGORIES, ORDERS
from provendor.sources.tables import Tables


def lead_time_by_category(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the mean lead time of completed orders per material category."""
    return lead_times.lead_time_by_category(
        build_order_measures(scope.orders(Tables.read(spark, data_dir)))
    )


def monthly_lead_time(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    supplier_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the mean lead time per supplier and month."""
    tables = Tables.read(spark, data_dir)
    return lead_times.monthly_lead_time(
        scope.orders_of_any_category(tables), tables.suppliers, supplier_ids
    )


def lead_time_variability(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    category_filters: Sequence[str] = (ALL, *CATEGORIES),
) -> DataFrame:
    """Return suppliers with high lead-time variability for each category filter value."""
    tables = Tables.read(spark, data_dir)
    order_measures = build_order_measures(scope.orders_of_any_category(tables))
    return lead_times.lead_time_variability(
        order_measures, tables.suppliers, category_filters
    )


def lead_time_distribution(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return lead-time box-plot statistics per material category."""
    return lead_times.lead_time_distribution(
        scope.orders_of_any_category(Tables.read(spark, data_dir))
    )


def seasonal_lead_time(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return the lead-time increase for orders placed in Q3 (July to September), per category."""
    return lead_times.seasonal_lead_time(scope.orders(Tables.read(spark, data_dir)))


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Estimate lead-time quartiles and tail quantiles in whole days per category and month, in one aggregation."""
    return lead_times.lead_time_quantiles(scope.orders(Tables.read(spark, data_dir)))


def monthly_lead_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's gap-filled monthly lead-time series, as used for forecasting."""
    return lead_times.monthly_series(Tables.read(spark, data_dir).orders)


def lead_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-order features and target used to train the lead-time models."""
    return order_features.lead_time_features(Tables.read(spark, data_dir).orders)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier history features for each order, using only data available when it was placed."""
    return order_features.with_prior_history(
        Tables.read(spark, data_dir).orders
    ).select(
        "po_id",
        "supplier_id",
        "order_date",
        "prior_orders",
        "prior_avg_lead_time",
        "prior_delay_rate",
        "lead_time",
    )


def lead_time_survival(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return each supplier's probability that an order is still undelivered after N days, including open orders."""
    return survival.lead_time_survival(
        scope.orders(Tables.read(spark, data_dir)), scope.today
    )


def material_reorder_points(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    days: int = 365,
    service_factor: float = stock.SERVICE_FACTOR,
) -> DataFrame:
    """Return each material's reorder point, safety stock and the portion of that stock due to lead-time variability."""
    recent_orders = Tables.read(spark, data_dir).dated(
        ORDERS, today - timedelta(days=days), today
    )
    return stock.reorder_points(recent_orders, today, days, service_factor)
