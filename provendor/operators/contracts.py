"""Contract expiry, coverage gaps, and SLA compliance against the effective contract."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from provendor.functions.arithmetic import exact_sum
from provendor.functions.measures import expires_within, is_open, lead_time
from provendor.operators.filters import filter_completed_orders, filter_not_null
from provendor.operators.joins import (
    join_orders_to_periods,
    union_by_name,
    with_supplier,
)
from provendor.operators.ranking import sort_into_range_partitions, with_row_number

EXPIRY_WARNING_DAYS = 30

# Default penalty rates, as fractions of the order value.
DAILY_DELAY_RATE = 0.02
DEFECT_PENALTY_RATE = 0.05


def renewal_status_mix(contracts: DataFrame) -> DataFrame:
    """Return the contract count and total value per renewal status. Status values are not normalized."""
    return (
        filter_not_null(contracts, "renewal_status")
        .groupBy("renewal_status")
        .agg(
            count("*").alias("contract_count"),
            zeroifnull(exact_sum("value_inr")).alias("total_value_inr"),
        )
    )


def contract_timeline(
    contracts: DataFrame,
    suppliers: DataFrame,
    today: date,
    warning_days: int = EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Number the contracts that have both dates by end date, and flag those expiring in 1 to ``warning_days`` days."""
    detail_columns = ("start_date", "end_date", "renewal_status")
    dated = filter_not_null(contracts, "start_date", "end_date").select(
        "contract_id", "supplier_id", *detail_columns
    )
    numbered = with_row_number(
        sort_into_range_partitions(dated, "end_date", "contract_id")
    )
    days_left = datediff("end_date", lit(today))
    return with_supplier(numbered, suppliers, "name").select(
        "contract_id",
        "place",
        "supplier_id",
        "name",
        *detail_columns,
        days_left.alias("days_to_expiry"),
        days_left.between(1, warning_days).alias("expiring_soon"),
    )


def expiring_contracts(
    contracts: DataFrame,
    suppliers: DataFrame,
    today: date,
    days: int = 90,
    warning_days: int = EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Return contracts of any status expiring in 0 to ``days`` days. Those within ``warning_days`` are urgent."""
    days_left = datediff("end_date", lit(today))
    return with_supplier(
        contracts.filter(expires_within(today, days)), suppliers, "name"
    ).select(
        "contract_id",
        "name",
        "value_inr",
        "end_date",
        "sla_lead_time_days",
        "renewal_status",
        days_left.alias("days_left"),
        (days_left <= warning_days).alias("is_urgent"),
    )


def find_coverage_gaps(contracts: DataFrame, until: date) -> DataFrame:
    """Return the date ranges with no active contract, between each supplier's first contract and ``until``.

    The window processes one row per start date, regardless of how many contracts a supplier has.
    """
    start_window = Window.partitionBy("supplier_id").orderBy("start_date")
    gaps = _max_end_by_start_date(contracts.filter(col("start_date") <= until)).select(
        "supplier_id",
        date_add(F.max("reach").over(start_window), 1).alias("first_day"),
        coalesce(date_sub(lead("start_date").over(start_window), 1), lit(until)).alias(
            "last_day"
        ),
    )
    return gaps.filter("first_day <= last_day")


def contract_lapses(contracts: DataFrame, orders: DataFrame, today: date) -> DataFrame:
    """Return each supplier's coverage gaps from its first contract to today, with the order count and value in each."""
    lapses = find_coverage_gaps(contracts, today)
    lapse_orders = join_orders_to_periods(
        orders.select("po_id", "supplier_id", "order_date", "total_value"),
        lapses,
        "inner",
    )
    return (
        union_by_name(lapse_orders, lapses)
        .withColumnsRenamed({"first_day": "lapse_start", "last_day": "lapse_end"})
        .groupBy("supplier_id", "lapse_start", "lapse_end")
        .agg(
            (datediff("lapse_end", "lapse_start") + 1).alias("lapse_days"),
            count("order_date").alias("order_count"),
            zeroifnull(exact_sum("total_value")).alias("order_value"),
        )
    )


def renewal_exposure(
    contracts: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    today: date,
    days: int = 90,
) -> DataFrame:
    """Return open orders and spend for suppliers whose last contract expires within ``days``.

    ``covered_until`` is the supplier's latest contract end date. Unlike ``expiring_contracts``, this excludes suppliers
    that have a later contract, even after a gap; ``contract_lapses`` reports such gaps. ``yearly_spend`` is the value
    of orders placed in the last 365 days, excluding Cancelled orders.
    """
    coverage_ends = (
        _filter_valid_contracts(contracts)
        .groupBy("supplier_id")
        .agg(F.max("end_date").alias("end_date"))
    )
    expiring = coverage_ends.filter(expires_within(today, days)).withColumnRenamed(
        "end_date", "covered_until"
    )
    is_recent = datediff(lit(today), "order_date").between(0, 364) & ~col(
        "status"
    ).eqNullSafe("Cancelled")
    order_stats = orders.groupBy("supplier_id").agg(
        count_if(is_open()).alias("open_orders"),
        exact_sum(when(is_recent, col("total_value"))).alias("spend"),
    )
    return with_supplier(
        expiring.join(order_stats, "supplier_id", "left"), suppliers, "name"
    ).select(
        "supplier_id",
        "name",
        "covered_until",
        datediff("covered_until", lit(today)).alias("days_left"),
        zeroifnull("open_orders").alias("open_orders"),
        zeroifnull("spend").alias("yearly_spend"),
    )


def resolve_contract_periods(contracts: DataFrame) -> DataFrame:
    """Split each supplier's contracts into non-overlapping periods, each with its effective ``contract``.

    The active contract with the latest start date takes precedence, with ties broken by lowest id. The two rules are
    applied separately, so no step holds more than one row per supplier and calendar day, regardless of contract count.
    """
    terms = (
        _filter_valid_contracts(contracts)
        .groupBy("supplier_id", "start_date", "end_date")
        .agg(
            F.min(
                struct("contract_id", "sla_lead_time_days", "sla_defect_limit_pct")
            ).alias("contract")
        )
    )
    tiebreak_window = Window.partitionBy("supplier_id", "start_date").orderBy(
        "contract.contract_id"
    )
    previous_max_end = F.max("end_date").over(
        tiebreak_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_terms = terms.withColumn(
        "takes_over", coalesce(date_add(previous_max_end, 1), "start_date")
    )
    return (
        effective_terms.filter("takes_over <= end_date")
        .join(_split_by_latest_start(contracts), ["supplier_id", "start_date"])
        .select(
            "supplier_id",
            "contract",
            greatest("takes_over", "span_start").alias("first_day"),
            least("end_date", "span_end").alias("last_day"),
        )
        .filter("first_day <= last_day")
    )


def _split_by_latest_start(contracts: DataFrame) -> DataFrame:
    """Split each supplier's timeline at contract boundaries, and find the latest active start date in each span."""
    boundaries = array_union(
        collect_list("start_date"), collect_list(date_add("reach", 1))
    )
    timelines = (
        _max_end_by_start_date(contracts)
        .groupBy("supplier_id")
        .agg(
            collect_list(struct("start_date", "reach")).alias("terms"),
            sort_array(boundaries).alias("edges"),
        )
    )

    def build_span(boundary: Column, index: Column) -> Column:
        active_terms = F.filter(
            "terms", lambda term: boundary.between(term.start_date, term.reach)
        )
        return struct(
            boundary.alias("span_start"),
            date_sub(get("edges", index + 1), 1).alias("span_end"),
            array_max(active_terms.start_date).alias("start_date"),
        )

    return timelines.select("supplier_id", inline(transform("edges", build_span)))


def contract_sla_compliance(
    contracts: DataFrame, orders: DataFrame, receipts: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Check each completed order's lead time and maximum defect rate against the contract effective on its order date.

    A breach flag is null if the value, the limit or the contract is missing.
    """
    return _with_breach_flags(contracts, orders, receipts, inspections).select(
        "po_id",
        "supplier_id",
        "contract.contract_id",
        "lead_time",
        "defect_rate",
        "lead_time_breach",
        "defect_breach",
    )


def contract_penalties(
    contracts: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    inspections: DataFrame,
    daily_delay_rate: float = DAILY_DELAY_RATE,
    defect_penalty_rate: float = DEFECT_PENALTY_RATE,
) -> DataFrame:
    """Compute supplier penalties for the breaches in ``contract_sla_compliance``, per contract and delivery quarter.

    A late order incurs ``daily_delay_rate`` of its value per day beyond the SLA lead time, uncapped. A defective order
    incurs ``defect_penalty_rate`` of its value once. The contracts' own penalty clauses are free text and are ignored.
    """
    value = col("total_value")
    is_late = col("lead_time_breach")
    is_defective = col("defect_breach")
    excess_days = when(
        is_late, col("lead_time").cast("bigint") - col("contract.sla_lead_time_days")
    )
    return (
        filter_not_null(
            _with_breach_flags(contracts, orders, receipts, inspections), "contract"
        )
        .groupBy(
            "contract.contract_id",
            trunc("actual_delivery", "quarter").alias("quarter_start"),
            "supplier_id",
        )
        .agg(
            count("*").alias("order_count"),
            zeroifnull(exact_sum(value)).alias("order_value"),
            count_if(is_late).alias("late_orders"),
            zeroifnull(F.sum(excess_days)).alias("excess_days"),
            zeroifnull(daily_delay_rate * exact_sum(excess_days * value)).alias(
                "delay_penalty"
            ),
            count_if(is_defective).alias("defective_orders"),
            zeroifnull(
                defect_penalty_rate * exact_sum(when(is_defective, value))
            ).alias("defect_penalty"),
        )
    )


def _with_breach_flags(
    contracts: DataFrame, orders: DataFrame, receipts: DataFrame, inspections: DataFrame
) -> DataFrame:
    max_defect_rates = (
        union_by_name(receipts, inspections)
        .groupBy("receipt_id")
        .agg(
            F.max("po_id").alias("po_id"), F.max("defect_rate_pct").alias("defect_rate")
        )
        .groupBy("po_id")
        .agg(F.max("defect_rate").alias("defect_rate"))
    )
    orders_with_contract = join_orders_to_periods(
        filter_completed_orders(orders), resolve_contract_periods(contracts)
    )
    return orders_with_contract.join(max_defect_rates, "po_id", "left").select(
        "*",
        lead_time().alias("lead_time"),
        (lead_time() > col("contract.sla_lead_time_days")).alias("lead_time_breach"),
        (col("defect_rate") > col("contract.sla_defect_limit_pct")).alias(
            "defect_breach"
        ),
    )


def _filter_valid_contracts(contracts: DataFrame) -> DataFrame:
    """Return contracts that have a supplier id and cover at least one day."""
    return filter_not_null(contracts, "supplier_id").filter("start_date <= end_date")


def _max_end_by_start_date(contracts: DataFrame) -> DataFrame:
    """Return the latest contract end date per supplier and start date, as ``reach``."""
    return (
        _filter_valid_contracts(contracts)
        .groupBy("supplier_id", "start_date")
        .agg(F.max("end_date").alias("reach"))
    )
