"""Reports on the quality of goods received. Scope filters apply to each inspection's order."""

from pyspark.sql import DataFrame, SparkSession

from provendor.models.receipt_features import inspection_features, receipt_features
from provendor.operators import inspections
from provendor.plans.scope import ALL_HISTORY, DEFAULT_SCOPE, Scope
from provendor.sources.tables import Tables


def defect_vs_delay(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each inspection's defect rate with its order's delivery delay."""
    return inspections.defect_vs_delay(scope.inspections(Tables.read(spark, data_dir)))


def defect_histogram(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return a defect-rate histogram in two-percentage-point bins, against the acceptable and critical thresholds."""
    return inspections.defect_histogram(scope.inspections(Tables.read(spark, data_dir)))


def defect_heatmap(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE, wide: bool = False
) -> DataFrame:
    """Return a dense grid of monthly defect rates for the fifteen worst suppliers, grouped by name.

    If ``wide`` is True, pivot to one row per supplier name and one column per month.
    """
    tables = Tables.read(spark, data_dir)
    heatmap = inspections.defect_heatmap(scope.inspections(tables), tables.suppliers)
    return inspections.pivot_defect_heatmap(heatmap) if wide else heatmap


def inspection_result_mix(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the count and share of each inspection result."""
    return inspections.inspection_result_mix(
        scope.inspections(Tables.read(spark, data_dir))
    )


def defect_by_category(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare defect rates across categories, and show whether late deliveries have more defects in each."""
    return inspections.defect_by_category(
        scope.inspections(Tables.read(spark, data_dir))
    )


def supplier_rejection_rate(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return the share of failed inspections per supplier."""
    return inspections.supplier_rejection_rate(
        scope.inspections(Tables.read(spark, data_dir))
    )


def supplier_defect_trend(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return each supplier's defect-rate trend."""
    return inspections.supplier_defect_trend(
        scope.inspections(Tables.read(spark, data_dir))
    )


def defect_trend_significance(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = ALL_HISTORY,
    min_months: int = 12,
    false_discoveries: float = 0.05,
) -> DataFrame:
    """Test supplier defect-rate trends for statistical significance, controlling the false discovery rate."""
    scoped_inspections = scope.inspections(Tables.read(spark, data_dir))
    return inspections.defect_trend_significance(
        scoped_inspections, min_months, false_discoveries
    )


def defect_type_shift(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return the quarter-over-quarter change in the distribution of defect types per category."""
    return inspections.defect_type_shift(
        scope.inspections(Tables.read(spark, data_dir))
    )


def receipt_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inspection joined to its receipt, order and supplier, with the four anomaly detection features."""
    tables = Tables.read(spark, data_dir)
    return inspection_features(
        tables.inspections,
        receipt_features(tables.receipts, tables.orders, tables.suppliers),
    )
