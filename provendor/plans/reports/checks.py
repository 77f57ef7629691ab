"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from provendor.functions.measures import delay_days
from provendor.operators import audits, validation
from provendor.sources.export_records import parse_records
from provendor.sources.schemas import BASE_TABLES, EXPORT_LINES, ORDERS
from provendor.sources.tables import Tables, read_table

# Maps each constraint type to the function that returns the rows violating it.
RULES = {
    "required": validation.rows_missing_values,
    "domains": validation.rows_outside_domains,
    "keys": validation.rows_with_bad_keys,
    "links": validation.rows_without_parent,
}


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each base table."""
    return validation.table_counts(Tables.read(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return validation.check_required_values(Tables.read(spark, data_dir))


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside each allowed set or range."""
    return validation.check_value_domains(Tables.read(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and duplicate primary keys in each base table."""
    return validation.check_primary_keys(Tables.read(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each of the five foreign keys."""
    return validation.check_foreign_keys(Tables.read(spark, data_dir))


def offending_rows(
    spark: SparkSession, data_dir: str, rule: str, table: str
) -> DataFrame:
    """Return the rows of ``table`` that violate ``rule``, which is one of required, domains, keys or links."""
    specs = {spec.name: spec for spec in BASE_TABLES}
    if rule not in RULES or table not in specs:
        raise ValueError(
            f"rule must be one of {', '.join(RULES)}, and table one of {', '.join(specs)}"
        )
    return RULES[rule](Tables.read(spark, data_dir), specs[table])


def check_lifecycle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that violate the procurement lifecycle, each with the rule violated."""
    return validation.check_lifecycle_rules(Tables.read(spark, data_dir))


def audit_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose booked total or unit is inconsistent with their quantity, price and category."""
    return audits.audit_order_values(Tables.read(spark, data_dir).orders)


def audit_inspection_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections whose recorded result or defect type is inconsistent with their defect rate."""
    return audits.audit_inspection_grades(Tables.read(spark, data_dir).inspections)


def read_order_exports(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the well-formed order records in the raw exports into typed rows, without validating constraints.

    Unparseable values become null and are counted. With ``strict``, meant for training, an unparseable date fails.
    """
    parsed = parse_records(read_table(spark, data_dir, EXPORT_LINES), ORDERS, strict)
    return parsed.filter("NOT is_malformed").select(
        "line_id",
        *ORDERS.columns,
        delay_days().alias("delay_days"),
        "unreadable_fields",
    )
