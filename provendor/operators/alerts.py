"""Daily alert detection and the corresponding ticket updates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from provendor.functions.measures import expires_within, is_open
from provendor.operators.contracts import EXPIRY_WARNING_DAYS
from provendor.operators.filters import deduplicate_by_key
from provendor.operators.joins import union_by_name
from provendor.operators.risk import DEFAULT_POLICY, RiskPolicy, build_supplier_profiles
from provendor.sources.schemas import TableSpec
from provendor.sources.tables import Tables

TICKETS = TableSpec(
    "alert_tickets",
    {
        "alert_type": "string",
        "subject_id": "string",
        "supplier_id": "string",
        "opened_on": "date",
        "closed_on": "date",
    },
)

# The key includes opened_on so an alert that recurs after its ticket was closed gets a new ticket.
TICKET_KEY = ("subject_id", "alert_type", "opened_on")

_STALE_AFTER = timedelta(days=2)


def detect_alerts(
    tables: Tables, today: date, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find expiring contracts, contacts unresolved for over two days, overdue orders and high-risk suppliers."""
    unresolved = tables.communications.filter("resolved = 'No'").filter(
        col("comm_date") < today - _STALE_AFTER
    )
    alert_sources = {
        "expiring_contract": (
            tables.contracts.filter(expires_within(today, EXPIRY_WARNING_DAYS)),
            "contract_id",
        ),
        "stale_contact": (
            deduplicate_by_key(unresolved, "comm_id", "supplier_id"),
            "comm_id",
        ),
        "overdue_order": (
            tables.orders.filter(is_open() & (col("expected_delivery") < today)),
            "po_id",
        ),
        "high_risk": (
            build_supplier_profiles(tables, policy).filter("risk_label = 'High'"),
            "supplier_id",
        ),
    }
    return union_by_name(
        *(
            df.select(
                lit(alert_type).alias("alert_type"),
                col(key).alias("subject_id"),
                "supplier_id",
            )
            for alert_type, (df, key) in alert_sources.items()
        )
    )


def compute_ticket_upserts(
    tickets: DataFrame, alerts: DataFrame, today: date
) -> DataFrame:
    """Return tickets to upsert: opened for new alerts, closed for cleared alerts, or updated with a new supplier."""
    active_alerts = alerts.withColumnRenamed("supplier_id", "raised_for").withColumn(
        "is_raised", lit(True)
    )
    joined = tickets.filter("closed_on IS NULL").join(
        active_alerts, ["alert_type", "subject_id"], "full"
    )
    is_cleared = isnull("is_raised")
    return joined.filter(
        is_cleared
        | expr("opened_on IS NULL OR supplier_id IS DISTINCT FROM raised_for")
    ).select(
        "alert_type",
        "subject_id",
        when(is_cleared, col("supplier_id"))
        .otherwise(col("raised_for"))
        .alias("supplier_id"),
        coalesce("opened_on", lit(today)).alias("opened_on"),
        when(is_cleared, today).alias("closed_on"),
    )
