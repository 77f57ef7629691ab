"""Publish the base tables as typed tables and CSV exports."""

from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, isnull, lit, nullif, xxhash64

from provendor.operators.validation import RuleCounter
from provendor.session import run_concurrently
from provendor.sources.csv_files import read_csv, write_csv
from provendor.sources.json_files import read_document, write_document
from provendor.sources.schemas import BASE_TABLES, TableSpec
from provendor.sources.scratch import resolve_output_folder
from provendor.sources.tables import Tables, read_table, require_tables, write_table
from provendor.sources.versions import require_current_version, new_version

_REPORT_SCHEMA = "table_name string, source_rows bigint, stored_rows bigint, csv_rows bigint, changed_rows bigint"
_VIOLATIONS_SCHEMA = "table_name string, null_violations map<string, bigint>, domain_violations map<string, bigint>"


class _Checksum(NamedTuple):
    """Row count and sum of row hashes. Independent of row order and computed without shuffling the rows."""

    rows: int
    hashes: Decimal | None


def publish_base_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the six stored tables and their CSV exports, uncleaned, and return the verification report.

    All twelve outputs are published atomically, and only if they match their sources when read back. Rule violations
    are counted during the write and can be retrieved with ``published_violations``.
    """
    require_tables(spark, data_dir, BASE_TABLES)
    tables = Tables.read(spark, data_dir)
    with new_version(spark, resolve_output_folder(spark, output_dir)) as version:
        report = run_concurrently(
            spark,
            (
                partial(_publish_table, tables[spec], spec, version)
                for spec in BASE_TABLES
            ),
        )
        write_document(spark, f"{version}/verification.json", report)
        if failed_checks := [check for check in report if not check["is_faithful"]]:
            raise RuntimeError(
                f"A published copy differs from its source: {failed_checks}"
            )
    return read_document(spark, f"{version}/verification.json", _REPORT_SCHEMA)


def published_violations(spark: SparkSession, published_dir: str) -> DataFrame:
    """Return per-column null and domain violation counts for the published tables without scanning them."""
    report = read_document(
        spark,
        f"{require_current_version(spark, published_dir)}/verification.json",
        _VIOLATIONS_SCHEMA,
    )
    counts_by_rule = report.unpivot("table_name", None, "rule", "counts")
    return counts_by_rule.select(
        "table_name", "rule", explode("counts").alias("column_name", "violations")
    )


def _publish_table(source: DataFrame, spec: TableSpec, version: str) -> dict:
    spark = source.sparkSession
    csv_path = f"{version}/{spec.name}.csv"
    counter = RuleCounter(spec)

    def store_table() -> _Checksum:
        write_table(counter.watch(source), version, spec)
        return _compute_checksum(read_table(spark, version, spec))

    def export_csv() -> _Checksum:
        write_csv(source, csv_path)
        return _compute_checksum(read_csv(spark, csv_path, spec))

    csv_checksum, table_checksum, source_checksum = run_concurrently(
        spark, [export_csv, store_table, partial(_compute_checksum, source)]
    )
    counts = counter.counts()
    return {
        "table_name": spec.name,
        "source_rows": source_checksum.rows,
        "stored_rows": table_checksum.rows,
        "csv_rows": csv_checksum.rows,
        "changed_rows": (
            0
            if csv_checksum == source_checksum
            else _count_changed_rows(source, read_csv(spark, csv_path, spec))
        ),
        "is_faithful": source_checksum == table_checksum == csv_checksum,
        "null_violations": counts.nulls,
        "domain_violations": counts.breaches,
    }


def _compute_checksum(rows: DataFrame) -> _Checksum:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return _Checksum(
        *_normalize_empty_strings(rows)
        .agg(count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
        .first()
    )


def _count_changed_rows(source: DataFrame, copy: DataFrame) -> int:
    """Count source rows, including duplicates, that are missing from the CSV copy. This shuffles both tables."""
    return (
        _normalize_empty_strings(source)
        .exceptAll(_normalize_empty_strings(copy))
        .count()
    )


def _normalize_empty_strings(rows: DataFrame) -> DataFrame:
    """Convert empty strings to null, since CSV does not distinguish between them."""
    return rows.withColumns(
        {
            name: nullif(name, lit(""))
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )
