"""Reports on supplier communications and contracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from provendor.operators import communications, contracts
from provendor.operators.totals import build_contact_measures
from provendor.plans.scope import ALL_HISTORY, DEFAULT_SCOPE, DEFAULT_TODAY, Scope
from provendor.sources.tables import Tables


def response_sla(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the share of resolved communications answered within 24 hours, against the 90% target."""
    return communications.response_sla(
        build_contact_measures(scope.communications(Tables.read(spark, data_dir)))
    )


def slowest_responders(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ten suppliers with the longest response times."""
    tables = Tables.read(spark, data_dir)
    return communications.slowest_responders(
        build_contact_measures(scope.communications(tables)), tables.suppliers
    )


def channel_mix(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return usage and response time per communication channel."""
    return communications.channel_mix(
        build_contact_measures(scope.communications(Tables.read(spark, data_dir)))
    )


def stale_communications(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Report communications unresolved for more than 48 hours, per supplier."""
    return communications.stale_communications(
        Tables.read(spark, data_dir).communications, today
    )


def renewal_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of contracts in each renewal status."""
    return contracts.renewal_status_mix(Tables.read(spark, data_dir).contracts)


def contract_timeline(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each contract's term and days until expiry."""
    tables = Tables.read(spark, data_dir)
    return contracts.contract_timeline(tables.contracts, tables.suppliers, today)


def expiring_contracts(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the contracts that expire within the next 90 days."""
    tables = Tables.read(spark, data_dir)
    return contracts.expiring_contracts(tables.contracts, tables.suppliers, today)


def contract_sla_compliance(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Check each completed order's lead time and defect rate against the contract active on its order date."""
    tables = Tables.read(spark, data_dir)
    orders = scope.orders(tables)
    return contracts.contract_sla_compliance(
        tables.contracts, orders, tables.receipts, tables.inspections
    )


def contract_penalties(
    spark: SparkSession,
    data_dir: str,
    daily_delay_rate: float = contracts.DAILY_DELAY_RATE,
    defect_rate: float = contracts.DEFECT_PENALTY_RATE,
) -> DataFrame:
    """Compute supplier delay and defect penalties per contract and quarter. Rates are fractions of order value."""
    tables = Tables.read(spark, data_dir)
    delivery_tables = tables.orders, tables.receipts, tables.inspections
    return contracts.contract_penalties(
        tables.contracts, *delivery_tables, daily_delay_rate, defect_rate
    )


def contract_lapses(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Report gaps in each supplier's contract coverage and the orders placed during them."""
    tables = Tables.read(spark, data_dir)
    return contracts.contract_lapses(tables.contracts, tables.orders, today)


def renewal_exposure(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return suppliers whose last contract expires within 90 days, with the business volume at risk."""
    tables = Tables.read(spark, data_dir)
    return contracts.renewal_exposure(
        tables.contracts, tables.orders, tables.suppliers, today
    )
