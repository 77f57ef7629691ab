"""Risk and scorecard reports, covering all active suppliers over their full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from provendor.operators import scorecard, sourcing
from provendor.operators.risk import (
    DEFAULT_POLICY,
    FEATURE_DEFAULTS,
    SCORE_COLUMNS,
    RiskPolicy,
    build_supplier_profiles,
    with_contract_compliance,
)
from provendor.operators.risk_history import risk_at_month_ends
from provendor.plans.scope import ALL_HISTORY, DEFAULT_SCOPE, DEFAULT_TODAY, Scope
from provendor.sources.tables import Tables


def supplier_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight risk features for each active supplier from all six tables."""
    tables = Tables.read(spark, data_dir)
    profiles = with_contract_compliance(
        build_supplier_profiles(tables), tables.contracts
    )
    return profiles.select("supplier_id", *FEATURE_DEFAULTS)


def supplier_risk_scores(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return a risk score from 0 to 100 and a rule-based risk label for each active supplier."""
    return _load_profiles(spark, data_dir, policy).select(*SCORE_COLUMNS)


def risk_profile(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the distribution of risk scores, per label and overall."""
    return scorecard.risk_profile(_load_profiles(spark, data_dir, policy))


def supplier_scorecard(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the supplier scorecard: risk metrics, country and mean lead time."""
    return scorecard.supplier_scorecard(_load_profiles(spark, data_dir, policy))


def scorecard_page(
    spark: SparkSession,
    data_dir: str,
    where: str = "risk_label = 'High'",
    sort_by: str = "risk_score",
    descending: bool = True,
    page: int = 2,
    size: int = 10,
) -> DataFrame:
    """Return a page of the filtered scorecard. Defaults to page 2 of High-risk suppliers by descending risk score."""
    sort_order = [desc(sort_by) if descending else asc_nulls_last(sort_by)]
    return scorecard.get_scorecard_page(
        supplier_scorecard(spark, data_dir), where, sort_order, page, size
    )


def supplier_radar(
    spark: SparkSession,
    data_dir: str,
    supplier_id: str | None = None,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the five radar chart metrics for all active suppliers, or for one by id, name and category, or name."""
    profiles = _load_profiles(spark, data_dir, DEFAULT_POLICY)
    if supplier_id is not None or name is not None:
        profiles = scorecard.find_supplier(profiles, supplier_id, name, category)
    return scorecard.supplier_radar(profiles)


def category_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category averages used to benchmark a supplier's radar chart metrics."""
    return scorecard.category_benchmark(_load_profiles(spark, data_dir, DEFAULT_POLICY))


def performance_ranking(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rank all active suppliers by a composite performance score, worst first."""
    return scorecard.performance_ranking(_load_profiles(spark, data_dir, policy))


def supplier_quadrants(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Assign suppliers to four delivery and quality quadrants, weighted by spend."""
    return scorecard.supplier_quadrants(_load_profiles(spark, data_dir, policy))


def supplier_kpi_sheet(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return all twelve procurement KPIs for each active supplier."""
    tables = Tables.read(spark, data_dir)
    return scorecard.supplier_kpi_sheet(
        build_supplier_profiles(tables), tables.contracts, tables.communications, today
    )


def open_orders_by_risk(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = ALL_HISTORY,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate open orders by supplier risk label (High, Medium or Low)."""
    tables = Tables.read(spark, data_dir)
    return scorecard.open_orders_by_risk(
        build_supplier_profiles(tables, policy), scope.orders(tables), scope.today
    )


def alternative_suppliers(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return up to three lower-risk suppliers for each material on order from a High-risk supplier."""
    tables = Tables.read(spark, data_dir)
    return sourcing.alternative_suppliers(
        build_supplier_profiles(tables, policy), tables.orders
    )


def monthly_risk_history(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return month-end risk snapshots for each active supplier over the scope's date range, to detect deterioration."""
    return risk_at_month_ends(
        Tables.read(spark, data_dir), *scope.closed_range(), policy
    )


def _load_profiles(spark: SparkSession, data_dir: str, policy: RiskPolicy) -> DataFrame:
    return build_supplier_profiles(Tables.read(spark, data_dir), policy)
