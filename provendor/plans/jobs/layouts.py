"""Publish tables in read-optimized layouts: partitioned by month for date filters, or bucketed for joins."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, zeroifnull

from provendor.operators.validation import RuleCounter, violation_counts
from provendor.session import run_concurrently
from provendor.sources.bucketed import write_bucketed
from provendor.sources.json_files import read_document, write_document
from provendor.sources.monthly import MONTH, repartition_by_month
from provendor.sources.schemas import (
    BASE_TABLES,
    INSPECTIONS,
    ORDERS,
    RECEIPTS,
    TableSpec,
)
from provendor.sources.scratch import resolve_output_folder
from provendor.sources.tables import Tables, read_table, require_tables, write_table
from provendor.sources.versions import new_version

MANIFEST = TableSpec(
    "archive_manifest",
    {
        "table_name": "string",
        MONTH: "string",
        "row_count": "bigint",
        "first_date": "date",
        "last_date": "date",
        "null_violations": "bigint",
        "domain_violations": "bigint",
    },
)

_BUCKET_COLUMNS = {ORDERS: "po_id", RECEIPTS: "po_id", INSPECTIONS: "receipt_id"}
_LAYOUT_SCHEMA = "table_name string, row_count bigint, bucket_column string, buckets int, largest_bucket bigint"


def publish_monthly_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_tables: bool = False,
) -> DataFrame:
    """Write the four dated tables, uncleaned, partitioned by month, and return the archive manifest.

    The manifest lists each partition's row count, date range and rule violations. Reports that use ``output_dir`` as
    their data directory prune partitions outside their date range. With ``all_tables``, suppliers and contracts are
    also copied, so every report can run against the archive. Each source is scanned once. The tables and manifest are
    published atomically, and only if they match the counts observed during the write.
    """
    specs = [spec for spec in BASE_TABLES if spec.dated_by or all_tables]
    require_tables(spark, data_dir, specs)
    tables = Tables.read(spark, data_dir)
    with new_version(spark, resolve_output_folder(spark, output_dir)) as version:
        run_concurrently(
            spark,
            (
                partial(write_table, tables[spec], version, spec)
                for spec in specs
                if not spec.dated_by
            ),
        )
        write_tasks = (
            partial(_write_partitioned_by_month, tables[spec], spec, version)
            for spec in specs
            if spec.dated_by
        )
        partition_stats, observed_totals = zip(
            *run_concurrently(spark, write_tasks), strict=True
        )
        write_table(reduce(DataFrame.union, partition_stats), version, MANIFEST)
        manifest = read_table(spark, version, MANIFEST)
        stored_totals = (
            manifest.groupBy("table_name")
            .sum("row_count", "null_violations", "domain_violations")
            .collect()
        )
        if set(stored_totals) != {totals for totals in observed_totals if totals[1]}:
            raise RuntimeError(
                f"The archive holds {stored_totals}, but {observed_totals} were written"
            )
    return manifest


def publish_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_bucket: int = 4_000_000,
) -> DataFrame:
    """Write the six tables, bucketing orders, receipts and inspections to avoid join shuffles, and return the layout.

    Orders and receipts are bucketed by ``po_id`` and inspections by ``receipt_id``, with at least one bucket per core.
    Each bucket is read by a single task, so a table whose skewed join key would put over twice ``rows_per_bucket`` in
    one bucket is written unbucketed, where Spark can still split it. The layout does not affect report results.
    """
    require_tables(spark, data_dir, BASE_TABLES)
    tables = Tables.read(spark, data_dir)
    max_row_count = max(
        run_concurrently(spark, (tables[spec].count for spec in _BUCKET_COLUMNS))
    )
    num_buckets = max(
        -(-max_row_count // rows_per_bucket), spark.sparkContext.defaultParallelism
    )

    def write_with_layout(spec: TableSpec, version: str) -> dict:
        df = tables[spec]
        bucket_col = _BUCKET_COLUMNS.get(spec)
        layout = {"table_name": spec.name}
        if bucket_col:
            bucket_sizes = df.groupBy(
                pmod(F.hash(bucket_col), lit(num_buckets))
            ).count()
            (layout["largest_bucket"],) = bucket_sizes.agg(
                zeroifnull(F.max("count"))
            ).first()
        if bucket_col and layout["largest_bucket"] <= 2 * rows_per_bucket:
            write_bucketed(
                df, f"{version}/{spec.name}.parquet", bucket_col, num_buckets
            )
            layout |= {"bucket_column": bucket_col, "buckets": num_buckets}
        else:
            write_table(df, version, spec)
        return {**layout, "row_count": read_table(spark, version, spec).count()}

    with new_version(spark, resolve_output_folder(spark, output_dir)) as version:
        layouts = run_concurrently(
            spark, (partial(write_with_layout, spec, version) for spec in BASE_TABLES)
        )
        write_document(spark, f"{version}/layout.json", layouts)
    return read_document(spark, f"{version}/layout.json", _LAYOUT_SCHEMA)


def _write_partitioned_by_month(
    rows: DataFrame, spec: TableSpec, version: str
) -> tuple[DataFrame, tuple[str, int, int, int]]:
    """Write a table partitioned by month and return its partition statistics and the totals observed while writing.

    Null and domain violation counts are stored on each row, so building the manifest scans only three narrow columns.
    """
    path = f"{version}/{spec.name}.parquet"
    counter = RuleCounter(spec)
    observed_df = counter.watch(repartition_by_month(rows, spec)).withColumns(
        violation_counts(spec)
    )
    observed_df.write.parquet(path, partitionBy=MONTH)
    stored_df = rows.sparkSession.read.schema(observed_df.schema).parquet(path)
    partition_stats = stored_df.groupBy(lit(spec.name).alias("table_name"), MONTH).agg(
        count("*").alias("row_count"),
        F.min(spec.dated_by).alias("first_date"),
        F.max(spec.dated_by).alias("last_date"),
        *(F.sum(name).alias(name) for name in violation_counts(spec)),
    )
    counts = counter.counts()
    return partition_stats, (
        spec.name,
        counts.rows,
        sum(counts.nulls.values()),
        sum(counts.breaches.values()),
    )
