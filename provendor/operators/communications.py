"""Supplier response time, SLA and communication channel metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    trunc,
    when,
)

from provendor.functions.arithmetic import (
    exact_mean,
    percent,
    rounded_decimal_mean,
    round_float_error,
)
from provendor.functions.measures import round_kpi, is_resolved
from provendor.operators.filters import (
    deduplicate_stream,
    filter_not_null,
    deduplicate_by_key,
    deduplicate_rows,
)
from provendor.operators.joins import with_supplier
from provendor.operators.ranking import top_k, with_share
from provendor.operators.totals import RESPONSE_TARGET_HOURS, total


def response_sla(totals: DataFrame, target: float = 90) -> DataFrame:
    """Return the percentage of resolved contacts answered within the SLA, its gap to ``target`` and its gauge band.

    ``totals`` is the output of ``build_contact_measures``.
    """
    sla_pct = col("sla_pct")
    return totals.agg(
        *_sla_metrics(total("resolved_count"), total("within_sla"))
    ).withColumns(
        {
            "gap_to_target": round_float_error(sla_pct - target),
            "band": when(sla_pct < 60, "red")
            .when(sla_pct < 80, "amber")
            .otherwise("green"),
        }
    )


def weekly_response_sla(
    communications: DataFrame, hours: float = RESPONSE_TARGET_HOURS
) -> DataFrame:
    """Compute SLA compliance per week (starting Monday) and channel. Accepts a batch or streaming DataFrame."""
    contacts = filter_not_null(communications, "comm_date", "channel").select(
        "comm_id",
        trunc("comm_date", "week").alias("week_start"),
        "channel",
        *_sla_flags(hours)
    )
    grouped = deduplicate_stream(contacts, "comm_id").groupBy("week_start", "channel")
    metrics = _sla_metrics(count_if("is_resolved"), count_if("is_timely"))
    return grouped.agg(count("*").alias("contact_count"), *metrics)


def _sla_flags(hours: float) -> list[Column]:
    """Build the SLA flag columns. A resolved contact with a null response time counts as an SLA breach."""
    is_timely = is_resolved() & (col("response_time_hours") <= hours)
    return [is_resolved().alias("is_resolved"), is_timely.alias("is_timely")]


def _sla_metrics(resolved_count: Column, within_sla_count: Column) -> list[Column]:
    return [
        resolved_count.alias("resolved_count"),
        within_sla_count.alias("within_sla"),
        round_kpi(percent(within_sla_count, resolved_count)).alias("sla_pct"),
    ]


def get_timed_contacts(communications: DataFrame) -> DataFrame:
    """Return deduplicated resolved contacts that have a supplier and a response time."""
    timed_contacts = filter_not_null(
        communications.filter(is_resolved()), "supplier_id", "response_time_hours"
    )
    return deduplicate_rows(timed_contacts, "comm_id", "supplier_id")


def supplier_response_time(communications: DataFrame) -> DataFrame:
    """Return each supplier's mean response time over ``get_timed_contacts``, plus a rounded copy as a risk feature."""
    return (
        get_timed_contacts(communications)
        .groupBy("supplier_id")
        .agg(
            exact_mean("response_time_hours").alias("avg_response_hours"),
            rounded_decimal_mean("response_time_hours", 2).alias(
                "response_time_avg_hours"
            ),
        )
    )


def slowest_responders(
    totals: DataFrame,
    suppliers: DataFrame,
    k: int = 10,
    hours: float = RESPONSE_TARGET_HOURS,
) -> DataFrame:
    """Return the ``k`` suppliers with the highest mean response time, flagging those above ``hours``.

    ``totals`` is the output of ``build_contact_measures``.
    """
    by_supplier = (
        filter_not_null(totals, "supplier_id")
        .filter("timed_count > 0")
        .groupBy("supplier_id")
    )
    means = by_supplier.agg(
        F.sum("timed_count").alias("contact_count"), _mean_response_hours()
    )
    response_times = with_supplier(means, suppliers, "name").select(
        "supplier_id",
        "name",
        "contact_count",
        "avg_response_hours",
        (col("avg_response_hours") > hours).alias("over_sla"),
    )
    return top_k(response_times, k, desc("avg_response_hours"), "supplier_id")


def channel_mix(totals: DataFrame) -> DataFrame:
    """Return each channel's contact count and share, and the mean response time of its resolved contacts.

    ``totals`` is the output of ``build_contact_measures``.
    """
    channels = (
        filter_not_null(totals, "channel")
        .groupBy("channel")
        .agg(total("contact_count"), _mean_response_hours())
    )
    return with_share(channels, "contact_count").select(
        "channel", "contact_count", "share_pct", "avg_response_hours"
    )


def _mean_response_hours() -> Column:
    return exact_mean("response_hours", count=F.sum("timed_count")).alias(
        "avg_response_hours"
    )


def stale_communications(
    communications: DataFrame, today: date, hours: float = 48
) -> DataFrame:
    """Summarise each supplier's contacts that are still unresolved more than ``hours`` after the contact date."""
    unresolved = filter_not_null(communications, "supplier_id").filter(
        "resolved = 'No'"
    )
    stale = unresolved.filter(col("comm_date") < today - timedelta(days=hours // 24))
    is_urgent = expr("priority IN ('High', 'Critical')").alias("is_urgent")
    return (
        deduplicate_by_key(stale, "comm_id", "supplier_id", "comm_date", is_urgent)
        .groupBy("supplier_id")
        .agg(
            count("*").alias("stale_count"),
            count_if("is_urgent").alias("urgent_count"),
            datediff(lit(today), F.min("comm_date")).alias("oldest_age_days"),
        )
    )
