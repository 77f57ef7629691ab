"""Feature drift relative to a baseline period for the lead-time and anomaly models."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    ln,
    sequence,
    size,
    when,
    zip_with,
)

from provendor.functions.measures import truncate_to_month
from provendor.models.order_features import with_order_features
from provendor.models.receipt_features import (
    FEATURES,
    inspection_features,
    receipt_features,
)
from provendor.operators.filters import filter_completed_orders, filter_not_null
from provendor.operators.ranking import sort_into_range_partitions, with_running_sum
from provendor.sources.schemas import TableSpec
from provendor.sources.scratch import stage
from provendor.sources.tables import Tables

DRIFT_REPORT = TableSpec(
    "feature_drift",
    {
        "feature": "string",
        "month": "date",
        "baseline_count": "bigint",
        "value_count": "bigint",
        "psi": "double",
        "is_drifted": "boolean",
    },
)

_ORDER_FEATURES = ("quantity", "unit_price", "expected_lead_time", "lead_time")
_NUM_BINS = 10


def extract_dated_features(tables: Tables) -> DataFrame:
    """Return one (``day``, ``feature``, ``value``) row per feature of each training order and inspected receipt."""

    def unpivot_features(
        df: DataFrame, date_col: str, features: tuple[str, ...]
    ) -> DataFrame:
        numeric = df.select(
            col(date_col).alias("day"), *(col(name).cast("double") for name in features)
        )
        return numeric.unpivot("day", list(features), "feature", "value")

    orders = with_order_features(filter_completed_orders(tables.orders, "training"))
    receipts = receipt_features(tables.receipts, tables.orders, tables.suppliers)
    inspected = inspection_features(tables.inspections, receipts)
    return unpivot_features(orders, "order_date", _ORDER_FEATURES).union(
        unpivot_features(inspected, "received_date", FEATURES)
    )


def compute_feature_drift(
    values: DataFrame, baseline_end: date, limit: float
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month, from ``baseline_end`` onwards.

    Bin edges are the exact baseline deciles, and a pseudocount of 0.5 prevents empty bins. Rows with a null value or
    date are skipped, as are features without a baseline. Assumes a small number of features.
    """
    # The baseline is aggregated as a single period with a null month.
    month = when(col("day") >= baseline_end, truncate_to_month("day")).alias("month")
    counts = stage(
        filter_not_null(values, "day", "value")
        .groupBy("feature", month, "value")
        .count()
    )
    edges = broadcast(_compute_decile_edges(counts.filter("month IS NULL")))
    bin_index = size(F.filter("edges", lambda edge: edge < col("value")))
    bin_counts = array(
        *(
            F.sum(when(col("bin") == i, col("count")).otherwise(0))
            for i in range(_NUM_BINS)
        )
    )
    periods = (
        counts.join(edges, "feature")
        .withColumn("bin", bin_index)
        .groupBy("feature", "month", "baseline_count")
        .agg(bin_counts.alias("bins"), F.sum("count").alias("value_count"))
        .withColumn(
            "baseline",
            F.max(when(isnull("month"), col("bins"))).over(
                Window.partitionBy("feature")
            ),
        )
    )
    psi = aggregate(
        zip_with("bins", "baseline", _psi_term), lit(0.0), lambda acc, term: acc + term
    )
    return (
        filter_not_null(periods, "month")
        .withColumns({"psi": psi, "is_drifted": psi > limit})
        .select(*DRIFT_REPORT.columns)
    )


def _compute_decile_edges(counts: DataFrame) -> DataFrame:
    """Return ``baseline_count`` and nine ``edges`` per feature. Ranking is range-partitioned to handle large inputs."""
    ranked = stage(
        with_running_sum(
            sort_into_range_partitions(counts, "feature", "value"), "count", "reached"
        )
    )
    baseline_count = F.sum("count").alias("baseline_count")
    start = F.min(col("reached") - col("count")).alias("start")
    feature_offsets = ranked.groupBy("feature").agg(baseline_count, start)
    deciles = feature_offsets.withColumn(
        "tenth", explode(sequence(lit(1), lit(_NUM_BINS - 1)))
    )
    positions = deciles.withColumn(
        "position",
        expr(f"start + (tenth * baseline_count + {_NUM_BINS - 1}) DIV {_NUM_BINS}"),
    )
    edges = ranked.join(broadcast(positions), "feature").filter(
        "position > reached - count AND position <= reached"
    )
    return edges.groupBy("feature", "baseline_count").agg(
        collect_list("value").alias("edges")
    )


def _psi_term(in_month: Column, in_baseline: Column) -> Column:
    month_share = (in_month + 0.5) / (col("value_count") + _NUM_BINS / 2)
    baseline_share = (in_baseline + 0.5) / (col("baseline_count") + _NUM_BINS / 2)
    return (month_share - baseline_share) * ln(month_share / baseline_share)
