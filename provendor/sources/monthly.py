"""Tables partitioned by calendar month, so that date range filters benefit from partition pruning."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_format, lit

from provendor.sources.schemas import TableSpec

MONTH = "month_label"
UNDATED = "undated"


def month_label(spec: TableSpec) -> Column:
    """Return the table's date column formatted as yyyy-MM, or ``UNDATED`` where it is null."""
    return coalesce(date_format(spec.dated_by, "yyyy-MM"), lit(UNDATED)).alias(MONTH)


def repartition_by_month(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``MONTH`` and rebalance on it, so each month produces few files, sorted by date. Skewed months are split."""
    return (
        df.select("*", month_label(spec))
        .hint("rebalance", MONTH)
        .sortWithinPartitions(MONTH, spec.dated_by)
    )


def filter_by_date_range(
    df: DataFrame, spec: TableSpec, start: date | None, end: date | None
) -> DataFrame:
    """Filter to an inclusive date range, pruning ``MONTH`` partitions if present. A bound of None is open-ended."""
    day = col(spec.dated_by)
    month = col(MONTH).try_cast("date")
    is_partitioned = MONTH in df.columns
    if start is not None:
        df = df.filter(
            (day >= start) & (month >= start.replace(day=1))
            if is_partitioned
            else day >= start
        )
    if end is not None:
        df = df.filter((day <= end) & (month <= end) if is_partitioned else day <= end)
    return df
