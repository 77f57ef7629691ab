"""Incremental risk scoring that applies order changes as deltas to additive totals.

The cost of rescoring scales with the number of changed orders rather than the affected suppliers' full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from provendor.functions.arithmetic import (
    mean_from_split_sums,
    percent,
    split_millionths,
)
from provendor.functions.measures import is_late, is_on_time, receipt_fulfillment
from provendor.operators.communications import supplier_response_time
from provendor.operators.filters import filter_active_suppliers, filter_completed_orders
from provendor.operators.joins import union_by_name
from provendor.operators.risk import DEFAULT_POLICY, RiskPolicy, with_risk_score
from provendor.sources.schemas import ORDERS, TableSpec
from provendor.sources.tables import Tables

# Totals derived from orders: delivery counts, plus the defect rates and fulfillment of their receipts.
_TOTAL_COLUMNS = {
    "completed": "bigint",
    "on_time": "bigint",
    "late": "bigint",
    "rated": "bigint",
    "defect_millionths": "double",
    "defect_remainder": "double",
    "measured": "bigint",
    "fulfillment_millionths": "double",
    "fulfillment_remainder": "double",
}

# Each supplier's score and label before any changes are applied.
_BASELINE_COLUMNS = {"old_score": "double", "old_label": "string"}
_SUPPLIER_COLUMNS = {
    "supplier_id": "string",
    "name": "string",
    "category": "string",
    "response_time_avg_hours": "double",
}

SCORE_TOTALS = TableSpec(
    "score_totals", {**_SUPPLIER_COLUMNS, **_BASELINE_COLUMNS, **_TOTAL_COLUMNS}
)
RISK_CHANGES = TableSpec(
    "risk_moves",
    {
        "supplier_id": "string",
        **dict.fromkeys(("old_score", "new_score"), "double"),
        **dict.fromkeys(("old_label", "new_label"), "string"),
    },
)


def compute_score_totals(
    tables: Tables, receipt_summary: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each active supplier's scoring inputs, given the output of ``risk.summarize_receipt_inspections``."""
    totals = (
        filter_active_suppliers(tables.suppliers)
        .join(
            _aggregate_signed_orders(
                tables.orders.withColumn("sign", lit(1)), receipt_summary
            ),
            "supplier_id",
            "left",
        )
        .join(supplier_response_time(tables.communications), "supplier_id", "left")
    )
    scored = compute_scores_from_totals(totals, policy).withColumnsRenamed(
        {"risk_score": "old_score", "risk_label": "old_label"}
    )
    return scored.select(*SCORE_TOTALS.columns)


def compute_score_deltas(
    old_orders: DataFrame, new_orders: DataFrame, receipt_summary: DataFrame
) -> DataFrame:
    """Compute the deltas to each affected supplier's totals when ``new_orders`` replace ``old_orders``.

    If an order is reassigned to another supplier, its receipts and inspections are reassigned with it.
    """
    signed_orders = [
        df.select(*ORDERS.columns, lit(sign).alias("sign"))
        for df, sign in ((old_orders, -1), (new_orders, 1))
    ]
    return _aggregate_signed_orders(
        union_by_name(*signed_orders), receipt_summary
    ).select("supplier_id", struct(*_TOTAL_COLUMNS).alias("shift"))


def apply_score_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the output of ``compute_score_deltas`` and return updated totals for the affected suppliers only."""
    updated_totals = {
        name: zeroifnull(name) + col(f"shift.{name}") for name in _TOTAL_COLUMNS
    }
    return totals.join(deltas, "supplier_id").withColumns(updated_totals).drop("shift")


def compute_scores_from_totals(
    totals: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add risk scores to the output of ``compute_score_totals``. Scores match ``risk.build_supplier_profiles``."""
    features = totals.withColumns(
        {
            "on_time_rate": percent("on_time", "completed"),
            "sla_breach_count": col("late"),
            "avg_defect_rate": mean_from_split_sums(
                "defect_millionths", "defect_remainder", "rated"
            ),
            "po_fulfillment_rate": mean_from_split_sums(
                "fulfillment_millionths", "fulfillment_remainder", "measured"
            ),
        }
    )
    return with_risk_score(features, policy)


def _aggregate_signed_orders(
    orders: DataFrame, receipt_summary: DataFrame
) -> DataFrame:
    """Aggregate totals per supplier, adding orders with a ``sign`` of 1 and subtracting those with -1."""
    sign = col("sign")
    fulfillment = receipt_fulfillment()
    delivery_deltas = filter_completed_orders(orders).select(
        "supplier_id",
        sign.alias("completed"),
        when(is_on_time(), sign).alias("on_time"),
        when(is_late(), sign).alias("late"),
    )
    defect_millionths, defect_remainder = split_millionths(sign * col("rate_total"))
    fulfillment_millionths, fulfillment_remainder = split_millionths(sign * fulfillment)
    receipt_deltas = receipt_summary.join(orders, "po_id").select(
        "supplier_id",
        (sign * col("rated")).alias("rated"),
        defect_millionths.alias("defect_millionths"),
        defect_remainder.alias("defect_remainder"),
        when(fulfillment.isNotNull(), sign).alias("measured"),
        fulfillment_millionths.alias("fulfillment_millionths"),
        fulfillment_remainder.alias("fulfillment_remainder"),
    )
    by_supplier = union_by_name(delivery_deltas, receipt_deltas).groupBy("supplier_id")
    return by_supplier.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS)
    )
