"""Publish daily snapshots of the tables and their risk scores, retaining only the most recent days."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from provendor.functions.measures import is_open
from provendor.operators.communications import supplier_response_time
from provendor.operators.risk import (
    DEFAULT_POLICY,
    RiskPolicy,
    summarize_receipt_inspections,
    build_supplier_profiles,
)
from provendor.operators.updates import merge_order_updates
from provendor.plans.jobs.risk_refresh import STORED_SCORES
from provendor.plans.scope import DEFAULT_TODAY
from provendor.session import run_concurrently
from provendor.sources import files
from provendor.sources.retention import (
    RetentionManager,
    list_expired_versions,
    get_retained_versions,
)
from provendor.sources.schemas import BASE_TABLES, ORDER_UPDATES, ORDERS
from provendor.sources.scratch import resolve_output_folder, scratch_scope
from provendor.sources.tables import (
    Tables,
    pin_version,
    read_table,
    require_tables,
    write_table,
)

# Today and the next two month ends, the last of which is published twice.
DEFAULT_RUN_DAYS = (
    DEFAULT_TODAY,
    date(2026, 4, 30),
    date(2026, 5, 31),
    date(2026, 5, 31),
)


def republish_with_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_days: Sequence[date] = DEFAULT_RUN_DAYS,
    keep: int = 2,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the tables and risk scores as of each date in ``run_days``, retaining the latest ``keep`` days.

    Each version includes order updates through the end of its day in UTC and replaces any version for the same day.
    Once it is committed, expired versions written by this call are deleted. Those from earlier calls are retired but
    not deleted; see ``removable_versions``. Returns each active supplier's score and order counts per retained version.
    """
    data_dir = pin_version(spark, data_dir)
    require_tables(spark, data_dir, [*BASE_TABLES, ORDER_UPDATES])
    retention = RetentionManager(spark, resolve_output_folder(spark, output_dir), keep)
    tables = Tables.read(spark, data_dir)
    with (
        _checkpoint_shared_aggregates(tables)
        if len(run_days) > 1
        else nullcontext((None, None))
    ) as (inspection_summary, response_times):
        for day in run_days:
            publish_day(
                tables, retention, day, policy, inspection_summary, response_times
            )
    return retained_scores(spark, retention.folder)


def publish_day(
    tables: Tables,
    retention: RetentionManager,
    day: date,
    policy: RiskPolicy = DEFAULT_POLICY,
    inspection_summary: DataFrame | None = None,
    response_times: DataFrame | None = None,
) -> None:
    """Publish the version for ``day``. Reusing ``retention`` across calls limits storage to one extra version.

    Days published from the same ``tables`` can share ``inspection_summary`` and ``response_times``; see
    ``build_supplier_profiles``.
    """
    spark = retention.spark
    end_of_day = datetime.combine(day, time.max, UTC)
    snapshot = {spec: tables[spec] for spec in BASE_TABLES}
    snapshot[ORDERS] = merge_order_updates(
        tables.orders, tables[ORDER_UPDATES].filter(col("changed_at") <= end_of_day)
    )
    with retention.new_version(day) as version, scratch_scope():
        run_concurrently(
            spark,
            (partial(write_table, df, version, spec) for spec, df in snapshot.items()),
        )
        profiles = build_supplier_profiles(
            Tables.read(spark, version), policy, inspection_summary, response_times
        )
        write_table(profiles, version, STORED_SCORES)


@contextmanager
def _checkpoint_shared_aggregates(
    tables: Tables,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Persist the inspection summary and response times within the context, since order updates do not affect them.

    ``DISK_ONLY`` storage on the executors keeps memory free for joins and leaves no files behind if the run is killed.
    """
    # Spark does not prune columns when caching. These counts only feed the rejection rate, which is not stored.
    unused_cols = dict.fromkeys(("inspected", "failed"), lit(None).cast("bigint"))
    inspection_summary = (
        summarize_receipt_inspections(tables.receipts, tables.inspections)
        .drop("receipt_id")
        .withColumns(unused_cols)
    )
    response_times = supplier_response_time(tables.communications).select(
        "supplier_id", "response_time_avg_hours"
    )
    try:
        yield inspection_summary.persist(
            StorageLevel.DISK_ONLY
        ), response_times.persist(StorageLevel.DISK_ONLY)
    finally:
        inspection_summary.unpersist()
        response_times.unpersist()


def retained_scores(spark: SparkSession, published_dir: str) -> DataFrame:
    """Return each active supplier's risk score and order counts for every retained daily version."""
    versions = get_retained_versions(spark, published_dir)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {published_dir}")

    def read_scores_for_day(day: date) -> DataFrame:
        orders_by_supplier = read_table(spark, versions[day], ORDERS).groupBy(
            "supplier_id"
        )
        order_counts = orders_by_supplier.agg(
            count("*").alias("order_count"), count_if(is_open()).alias("open_orders")
        )
        return (
            read_table(spark, versions[day], STORED_SCORES)
            .join(order_counts, "supplier_id", "left")
            .select(
                lit(day).alias("run_day"),
                "supplier_id",
                lit(day == max(versions)).alias("is_current"),
                *(
                    zeroifnull(name).alias(name)
                    for name in ("order_count", "open_orders")
                ),
                "risk_score",
                "risk_label",
            )
        )

    return reduce(DataFrame.union, map(read_scores_for_day, versions))


def removable_versions(spark: SparkSession, published_dir: str) -> DataFrame:
    """Return the path and size of each expired or abandoned version left by earlier runs, for manual cleanup."""
    version_sizes = [
        (path, files.size_in_bytes(spark, path))
        for path in list_expired_versions(spark, published_dir)
    ]
    return spark.createDataFrame(version_sizes, "path string, size_in_bytes bigint")
