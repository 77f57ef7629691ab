"""Tests for parameterised SQL over the base tables."""

from datetime import date

import pytest

from provendor.plans.reports.orders import sql_filtered_orders
from provendor.plans.scope import Scope
from provendor.sources.schemas import BASE_TABLES, ORDERS, SUPPLIERS
from provendor.sources.statements import run_sql
from tests.support.rows import order, supplier, values, append_parquet_files

# Synthetic SQL injection attempt.
SQL_INJECTION_PAYLOAD = "x' OR '1'='1' -- {?}"


def test_all_base_tables_are_queryable(spark, messy_dir, messy_rows):
    subqueries = ", ".join(
        f"(SELECT count(*) FROM {spec.name})" for spec in BASE_TABLES
    )
    assert list(run_sql(spark, messy_dir, f"SELECT {subqueries};").first()) == [
        len(messy_rows[s]) for s in BASE_TABLES
    ]
    assert spark.catalog.listTables() == []


def test_supports_braces_comments_and_ctes(spark, messy_dir):
    statement = "WITH one AS (SELECT * FROM suppliers WHERE supplier_id = ?) SELECT '{a}' || name FROM one -- done"
    assert run_sql(spark, messy_dir, statement, ["S0"]).first()[0] == "{a}Name of S0"


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("SELECT 'S0' FROM suppliers; -- note", "S0"),
        (
            "/* first */ with recursive n AS (SELECT 1 AS i UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT 'ok'",
            "ok",
        ),
        ("EXPLAIN FORMATTED SELECT name FROM suppliers", "Physical Plan"),
        ("DESCRIBE QUERY SELECT name FROM suppliers", "name"),
        ("DESCRIBE contracts;", "contract_id"),
    ],
)
def test_supports_explain_describe_and_comments(spark, messy_dir, statement, expected):
    assert expected in run_sql(spark, messy_dir, statement).first()[0]


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(None, None, SQL_INJECTION_PAYLOAD), ["hostile"]),
        (Scope(None, None, "All"), ["early", "hostile", "undated"]),
        (Scope(date(2025, 1, 10), None, ""), ["hostile"]),
        (Scope(None, date(2020, 1, 1), None), ["early"]),
    ],
)
def test_parameters_are_bound_as_literals(spark, tmp_path, scope, expected):
    orders = [
        order("early", date(2020, 1, 1)),
        order("hostile", category=SQL_INJECTION_PAYLOAD),
        order("undated", order_date=None),
    ]
    data_dir = append_parquet_files(tmp_path, {SUPPLIERS: [supplier()], ORDERS: orders})
    assert values(sql_filtered_orders(spark, data_dir, scope), "po_id") == expected
