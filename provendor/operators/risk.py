"""Supplier risk features, scores and labels computed from each supplier's history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from provendor.functions.arithmetic import (
    exact_mean,
    exact_sum,
    percent,
    round_half_even,
    sample_variance,
    round_float_error,
)
from provendor.functions.measures import (
    is_completed,
    is_failed,
    is_late,
    is_on_time,
    is_open,
    lead_time,
    receipt_fulfillment,
)
from provendor.operators.communications import supplier_response_time
from provendor.operators.filters import (
    filter_active_suppliers,
    filter_not_null,
    deduplicate_rows,
)
from provendor.operators.joins import union_by_name
from provendor.sources.tables import Tables

RISK_LABELS = ("High", "Medium", "Low")

# Defaults for the eight risk features, used when a supplier has no history for a feature.
FEATURE_DEFAULTS = {
    "on_time_rate": 50,
    "avg_defect_rate": 5,
    "avg_lead_time_days": 15,
    "lead_time_variance": 5,
    "response_time_avg_hours": 24,
    "sla_breach_count": 0,
    "po_fulfillment_rate": 90,
    "contract_compliance": 0,
}

# Features rounded to two decimal places for both reporting and scoring.
_ROUNDED_FEATURES = (
    "on_time_rate",
    "avg_defect_rate",
    "response_time_avg_hours",
    "po_fulfillment_rate",
)

SCORE_COLUMNS = (
    "supplier_id",
    "name",
    "category",
    "on_time_rate",
    "avg_defect_rate",
    "risk_score",
    "risk_label",
)


@dataclass(frozen=True)
class RiskPolicy:
    """Risk score weights and risk label thresholds.

    The breach limits are absolute counts that suit suppliers with a few dozen orders; raise them for larger ones.
    """

    delivery_weight: float = 0.3
    quality_weight: float = 0.3
    response_weight: float = 0.2
    fulfillment_weight: float = 0.2

    high_on_time_below: float = 70
    high_defect_rate_above: float = 10
    high_breaches_above: int = 5

    low_on_time_above: float = 90
    low_defect_rate_below: float = 3
    low_breaches_at_most: int = 1

    def score(self) -> Column:
        """Return 100 minus the weighted sum, clipped to 0-100. Very high defect rates give a negative quality term."""
        weighted_sum = (
            self.delivery_weight * col("on_time_rate")
            + self.quality_weight * expr("100 - 5 * avg_defect_rate")
            + self.response_weight
            * expr("greatest(100 - response_time_avg_hours / 2, 0)")
            + self.fulfillment_weight * col("po_fulfillment_rate")
        )
        return round_half_even(
            round_float_error(least(greatest(100 - weighted_sum, lit(0)), lit(100))), 2
        )

    def label(self) -> Column:
        """Return High if any high-risk rule matches, Low if all low-risk rules do, else Medium. Ignores the score."""
        on_time_rate = col("on_time_rate")
        defect_rate = col("avg_defect_rate")
        breach_count = col("sla_breach_count")
        is_high_risk = (
            (on_time_rate < self.high_on_time_below)
            | (defect_rate > self.high_defect_rate_above)
            | (breach_count > self.high_breaches_above)
        )
        is_low_risk = (
            (on_time_rate > self.low_on_time_above)
            & (defect_rate < self.low_defect_rate_below)
            & (breach_count <= self.low_breaches_at_most)
        )
        return when(is_high_risk, "High").when(is_low_risk, "Low").otherwise("Medium")


DEFAULT_POLICY = RiskPolicy()


def aggregate_order_stats(orders: DataFrame) -> DataFrame:
    """Compute all order metrics needed for supplier assessments in a single aggregation.

    Despite its conventional name, ``lead_time_variance`` is a standard deviation.
    """
    completed = is_completed()
    completed_count = count_if(completed)
    lead_days = when(completed, lead_time().cast("double"))
    lead_time_stddev = sqrt(
        sample_variance(
            count(lead_days), F.sum(lead_days), F.sum(lead_days * lead_days)
        )
    )
    return orders.groupBy("supplier_id").agg(
        percent(count_if(completed & is_on_time()), completed_count).alias(
            "on_time_rate"
        ),
        count_if(completed & is_late()).alias("sla_breach_count"),
        avg(lead_days).alias("avg_lead_time_days"),
        when(completed_count > 0, zeroifnull(lead_time_stddev)).alias(
            "lead_time_variance"
        ),
        avg(lead_time()).alias("any_status_lead_time"),
        count_if(is_open()).alias("open_orders"),
        zeroifnull(exact_sum("total_value")).alias("spend"),
        exact_mean("unit_price").alias("avg_unit_price"),
    )


def summarize_receipt_inspections(
    receipts: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Return one row per order receipt with its total, failed and rated inspection counts and sum of defect rates.

    Uses a union and a single aggregation instead of a join, which also deduplicates resent receipts.
    """
    inspection_results = filter_not_null(inspections, "receipt_id").select(
        "inspection_id", "receipt_id", "defect_rate_pct", is_failed().alias("is_failed")
    )
    return (
        union_by_name(
            receipts,
            deduplicate_rows(inspection_results, "inspection_id", "receipt_id"),
        )
        .groupBy("receipt_id")
        .agg(
            F.max("po_id").alias("po_id"),
            F.max("received_quantity").alias("received_quantity"),
            count("inspection_id").alias("inspected"),
            count_if("is_failed").alias("failed"),
            count("defect_rate_pct").alias("rated"),
            exact_sum("defect_rate_pct").alias("rate_total"),
        )
        .filter("po_id IS NOT NULL")
    )


def aggregate_receipt_stats(
    orders: DataFrame,
    receipts: DataFrame,
    inspections: DataFrame,
    receipt_summary: DataFrame | None = None,
) -> DataFrame:
    """Compute defect, rejection and fulfillment metrics per supplier.

    Inspections are pre-aggregated per receipt, so one join to orders covers all metrics and a receipt with multiple
    inspections counts only once towards fulfillment. Pass ``receipt_summary`` to reuse the output of
    ``summarize_receipt_inspections``.
    """
    if receipt_summary is None:
        receipt_summary = summarize_receipt_inspections(receipts, inspections)
    order_receipts = receipt_summary.join(orders, "po_id")
    return order_receipts.groupBy("supplier_id").agg(
        exact_mean("rate_total", count=F.sum("rated")).alias("avg_defect_rate"),
        percent(F.sum("failed"), F.sum("inspected")).alias("rejection_rate_pct"),
        exact_mean(receipt_fulfillment()).alias("po_fulfillment_rate"),
        exact_sum("received_quantity").alias("quantity_received"),
        exact_sum("quantity").alias("quantity_ordered"),
    )


def build_supplier_profiles(
    tables: Tables,
    policy: RiskPolicy = DEFAULT_POLICY,
    receipt_summary: DataFrame | None = None,
    response_times: DataFrame | None = None,
) -> DataFrame:
    """Build one wide row per active supplier with its metrics, risk score and risk label.

    The risk and scorecard reports are projections of this DataFrame; column pruning skips the unused metrics.
    Each table is aggregated to one row per supplier before joining, so high-volume suppliers do not cause skew.

    ``summarize_receipt_inspections`` and ``supplier_response_time`` do not depend on orders. To score multiple order
    snapshots, compute them once and pass them as ``receipt_summary`` and ``response_times``.
    """
    if response_times is None:
        response_times = supplier_response_time(tables.communications)
    profiles = (
        filter_active_suppliers(tables.suppliers)
        .select("supplier_id", "name", "category", "country", "baseline_price_index")
        .join(aggregate_order_stats(tables.orders), "supplier_id", "left")
        .join(response_times, "supplier_id", "left")
        .join(
            aggregate_receipt_stats(
                tables.orders, tables.receipts, tables.inspections, receipt_summary
            ),
            "supplier_id",
            "left",
        )
    )
    return with_risk_score(profiles, policy)


def with_risk_score(
    features: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Round the features, fill nulls with defaults, and add ``risk_score`` and ``risk_label``."""

    def prepare_feature(name: str) -> Column:
        value = round_half_even(name, 2) if name in _ROUNDED_FEATURES else col(name)
        return coalesce(value, lit(FEATURE_DEFAULTS[name]))

    imputed = features.withColumns(
        {
            name: prepare_feature(name)
            for name in features.columns
            if name in FEATURE_DEFAULTS
        }
    )
    return imputed.withColumns(
        {"risk_score": policy.score(), "risk_label": policy.label()}
    )


def with_contract_compliance(profiles: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``contract_compliance``: 1 if the supplier has an Active contract, regardless of its dates, else 0."""
    contracted_suppliers = (
        contracts.filter("renewal_status = 'Active'").select("supplier_id").distinct()
    )
    compliance_flags = contracted_suppliers.withColumn("contract_compliance", lit(1))
    return profiles.join(compliance_flags, "supplier_id", "left").fillna(
        0, "contract_compliance"
    )


def with_risk_label(supplier_stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each supplier's ``risk_label``, defaulting to Inactive for unscored (inactive or unknown) suppliers."""
    labelled = supplier_stats.join(
        profiles.select("supplier_id", "risk_label"), "supplier_id", "left"
    )
    return labelled.fillna("Inactive", "risk_label")
