"""Audits that recompute recorded values from the business rules and report mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, lit, when

from provendor.functions.arithmetic import round_half_even
from provendor.operators.filters import filter_not_null, deduplicate_by_key
from provendor.operators.inspections import ACCEPTABLE_DEFECT_RATE, CRITICAL_DEFECT_RATE

_AMOUNT_TYPE = "decimal(36, 16)"


def with_computed_value(orders: DataFrame) -> DataFrame:
    """Add ``computed_value``, rounded to the cent, and ``computed_unit`` ("trips" for Logistics, otherwise "units")."""
    return orders.withColumns(
        {
            "computed_value": round_half_even(col("quantity") * col("unit_price"), 2),
            "computed_unit": when(col("category") == "Logistics", "trips").otherwise(
                "units"
            ),
        }
    )


def audit_order_values(orders: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Return orders whose recorded and computed totals differ by more than ``tolerance``, or whose units differ."""
    recorded = col("total_value")
    computed = col("computed_value")
    # Null if either amount is null or overflows the decimal type; any difference then counts as a mismatch.
    abs_diff = F.abs(recorded.try_cast(_AMOUNT_TYPE) - computed.try_cast(_AMOUNT_TYPE))
    audited = with_computed_value(orders).select(
        "po_id",
        recorded,
        computed,
        (
            ~recorded.eqNullSafe(computed) & coalesce(abs_diff > tolerance, lit(True))
        ).alias("value_differs"),
        "unit",
        "computed_unit",
        (~equal_null("unit", "computed_unit")).alias("unit_differs"),
    )
    return audited.filter("value_differs OR unit_differs")


def grade_inspections(
    inspections: DataFrame,
    fail_above: float = CRITICAL_DEFECT_RATE,
    conditional_above: float = ACCEPTABLE_DEFECT_RATE,
    defect_type_above: float = 2,
) -> DataFrame:
    """Grade inspections with a non-null defect rate. The defect type is kept only above ``defect_type_above``."""
    rate = col("defect_rate_pct")
    result = (
        when(rate > fail_above, "Fail")
        .when(rate > conditional_above, "Conditional")
        .otherwise("Pass")
    )
    return filter_not_null(inspections, "defect_rate_pct").withColumns(
        {
            "computed_result": result,
            "computed_defect_type": when(rate > defect_type_above, col("defect_type")),
        }
    )


def audit_inspection_grades(inspections: DataFrame) -> DataFrame:
    """Return inspections whose recorded result or defect type differs from that of ``grade_inspections``."""
    is_match = equal_null("inspection_result", "computed_result") & equal_null(
        "defect_type", "computed_defect_type"
    )
    compared_cols = (
        "inspection_result",
        "computed_result",
        "defect_type",
        "computed_defect_type",
    )
    return deduplicate_by_key(
        grade_inspections(inspections).filter(~is_match),
        "inspection_id",
        "defect_rate_pct",
        *compared_cols
    )
