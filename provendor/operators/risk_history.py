"""Month-end snapshots of supplier risk."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    pmod,
    sequence,
    when,
)

from provendor.functions.arithmetic import exact_mean, exact_sum, percent
from provendor.functions.measures import (
    is_late,
    is_on_time,
    truncate_to_month,
    receipt_fulfillment,
)
from provendor.operators.communications import get_timed_contacts
from provendor.operators.filters import (
    filter_active_suppliers,
    filter_completed_orders,
    filter_not_null,
    deduplicate_by_key,
)
from provendor.operators.joins import (
    join_inspections_to_receipts,
    optimize_skew_joins,
    union_by_name,
)
from provendor.operators.risk import DEFAULT_POLICY, RiskPolicy, with_risk_score
from provendor.sources.tables import Tables

# Maps each averaged feature to its source column in the events.
_MEAN_FEATURE_SOURCES = {
    "avg_defect_rate": "defect_rate_pct",
    "po_fulfillment_rate": "fulfillment_pct",
    "response_time_avg_hours": "response_time_hours",
}

# Partitions are considered skewed if the ratio of the largest row count to the mean exceeds this.
_MAX_SKEW_RATIO = 1.1


def risk_at_month_ends(
    tables: Tables, start: date, end: date, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each active supplier's point-in-time score and label at every month end from ``start`` to ``end``.

    To avoid recomputing history for each month, events are aggregated once per supplier and month. Features come from
    running sums over those aggregates, and scores are forward-filled through months without events.
    """
    first_month = start.replace(day=1)
    last_month = end.replace(day=1)
    running_window = Window.partitionBy("supplier_id").orderBy("month")
    next_event_month = coalesce(
        lead("month").over(running_window), add_months(lit(last_month), 1)
    )
    features = _aggregate_monthly_totals(tables, first_month, last_month).select(
        "supplier_id",
        "month",
        months_between(next_event_month, "month").cast("int").alias("months_held"),
        bool_or("is_active").over(running_window).alias("is_active"),
        F.sum("late").over(running_window).alias("sla_breach_count"),
        percent(
            F.sum("on_time").over(running_window),
            F.sum("completed").over(running_window),
        ).alias("on_time_rate"),
        *(
            exact_mean(f"{name}_total", F.sum(f"{name}_count"), running_window).alias(
                name
            )
            for name in _MEAN_FEATURE_SOURCES
        ),
    )
    return (
        with_risk_score(features.filter("is_active"), policy)
        .withColumn("earlier_label", lag("risk_label").over(running_window))
        .withColumn("step", explode(sequence(lit(0), col("months_held") - 1)))
        .select(
            "supplier_id",
            last_day(add_months("month", "step")).alias("month_end"),
            "risk_score",
            "risk_label",
            when(col("step") == 0, col("earlier_label"))
            .otherwise(col("risk_label"))
            .alias("previous_label"),
        )
    )


def _aggregate_monthly_totals(
    tables: Tables, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate events by supplier and month, rolling events before ``first_month`` into that month.

    Undated events and those after ``last_month`` are dropped only after aggregation. An earlier filter would be pushed
    down to just one of the two branches that read receipts, causing Spark to deduplicate them twice.
    """
    is_within_cutoff = col("month") <= last_month
    return (
        filter_not_null(_build_score_events(tables, first_month), "supplier_id")
        .groupBy(
            "supplier_id",
            when(is_within_cutoff, greatest("month", lit(first_month))).alias("month"),
        )
        .agg(
            bool_or(is_within_cutoff).alias("in_time"),
            bool_or("is_active").alias("is_active"),
            *(count_if(flag).alias(flag) for flag in ("completed", "on_time", "late")),
            *(
                exact_sum(source_col).alias(f"{name}_total")
                for name, source_col in _MEAN_FEATURE_SOURCES.items()
            ),
            *(
                count(source_col).alias(f"{name}_count")
                for name, source_col in _MEAN_FEATURE_SOURCES.items()
            ),
        )
        .filter("in_time")
    )


def _build_score_events(tables: Tables, first_month: date) -> DataFrame:
    """Union all events that affect risk scores, plus a marker row in ``first_month`` for each active supplier."""
    active_markers = filter_active_suppliers(tables.suppliers).select(
        "supplier_id", lit(first_month).alias("month"), lit(True).alias("is_active")
    )
    deliveries = filter_completed_orders(tables.orders).select(
        "supplier_id",
        truncate_to_month("actual_delivery"),
        lit(True).alias("completed"),
        is_on_time().alias("on_time"),
        is_late().alias("late"),
    )
    responses = get_timed_contacts(tables.communications).select(
        "supplier_id", truncate_to_month("comm_date"), "response_time_hours"
    )
    return union_by_name(
        active_markers, deliveries, responses, _build_receipt_inspection_events(tables)
    )


def _build_receipt_inspection_events(tables: Tables) -> DataFrame:
    """Union receipt and inspection events, then look up their supplier in a single join to orders.

    Each table is shuffled once by ``receipt_id`` for both deduplication and the receipt-inspection join. Spark cannot
    split those partitions, so if the join key is skewed, the tables are deduplicated first in separate shuffles.
    """
    valid_receipts = filter_not_null(tables.receipts, "receipt_id", "po_id")
    inspection_results = filter_not_null(tables.inspections, "receipt_id").select(
        "inspection_id",
        "receipt_id",
        truncate_to_month("inspection_date"),
        "defect_rate_pct",
    )
    is_balanced = _is_evenly_spread(
        union_by_name(valid_receipts, inspection_results), "receipt_id"
    )
    receipts = deduplicate_by_key(
        valid_receipts,
        "receipt_id",
        "po_id",
        "received_date",
        "received_quantity",
        for_join=is_balanced,
    )
    receipt_events = receipts.select(
        "po_id", truncate_to_month("received_date"), "received_quantity"
    )
    # merge_late only takes effect for joins built inside this context manager.
    with optimize_skew_joins(receipts.sparkSession):
        matched_inspections = join_inspections_to_receipts(
            inspection_results, receipts, merge_late=is_balanced
        )
    inspection_events = matched_inspections.select("po_id", "month", "defect_rate_pct")
    return (
        union_by_name(receipt_events, inspection_events)
        .join(tables.orders, "po_id")
        .select(
            "supplier_id",
            "month",
            "defect_rate_pct",
            receipt_fulfillment().alias("fulfillment_pct"),
        )
    )


def _is_evenly_spread(df: DataFrame, key: str) -> bool:
    """Check if shuffling by ``key`` would give balanced partitions. Each task emits only one count per partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_sizes = [
        size
        for _, size in df.groupBy(pmod(F.hash(key), lit(num_partitions)))
        .count()
        .collect()
    ]
    return (
        max(partition_sizes, default=0)
        <= _MAX_SKEW_RATIO * sum(partition_sizes) / num_partitions
    )
