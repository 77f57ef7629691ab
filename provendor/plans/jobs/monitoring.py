"""Recurring monitoring jobs for alert tickets and model feature drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from provendor.models.drift import (
    DRIFT_REPORT,
    extract_dated_features,
    compute_feature_drift,
)
from provendor.operators.alerts import (
    TICKET_KEY,
    TICKETS,
    detect_alerts,
    compute_ticket_upserts,
)
from provendor.operators.risk import DEFAULT_POLICY, RiskPolicy
from provendor.plans.scope import DEFAULT_TODAY
from provendor.sources.scratch import resolve_output_folder, releases_scratch
from provendor.sources.tables import Tables, read_table, write_table
from provendor.sources.upserts import UpsertTable
from provendor.sources.versions import new_version


def sync_alert_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = DEFAULT_TODAY,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Open a ticket for each new alert, close tickets whose alert has cleared, and return all stored tickets.

    Alerts cover expiring contracts, stale contacts, overdue orders and High risk suppliers. Closed tickets are kept.
    """
    return sync_tickets(
        spark,
        Tables.read(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        today,
        policy,
    )


def sync_tickets(
    spark: SparkSession,
    tables: Tables,
    ticket_dir: str,
    today: date,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Sync tickets with the alerts detected in ``tables``. Uses a single upsert, so it is safe to interrupt or rerun."""
    tickets = UpsertTable(spark, ticket_dir, TICKETS, TICKET_KEY)
    tickets.upsert(
        compute_ticket_upserts(
            tickets.read(), detect_alerts(tables, today, policy), today
        )
    )
    return tickets.read()


@releases_scratch
def monitor_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_end: date = date(2025, 7, 1),
    limit: float = 0.2,
) -> DataFrame:
    """Publish the monthly drift of each model feature relative to its values before ``baseline_end``.

    A population stability index (PSI) above ``limit`` typically indicates that a model needs retraining.
    """
    report = compute_feature_drift(
        extract_dated_features(Tables.read(spark, data_dir)), baseline_end, limit
    )
    with new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/{DRIFT_REPORT.name}"
    ) as version:
        write_table(report, version, DRIFT_REPORT)
    return read_table(spark, version, DRIFT_REPORT)
