"""Tests for the dashboard, model refresh, portfolio summary and end-to-end pipeline."""

import json
from pathlib import Path

import pytest

from provendor.catalog import COMMANDS_BY_NAME
from provendor.plans.jobs import dashboard, serving
from provendor.sources.schemas import ORDERS, SUPPLIERS
from tests.support.rows import order, supplier, values


def count_versions(folder):
    return len(list(Path(folder).glob("v*")))


@pytest.mark.parametrize(
    "name",
    [
        "top_risk_suppliers",
        "top_anomalies",
        "stream_anomaly_scoring",
    ],
)
def test_model_job_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert COMMANDS_BY_NAME[name](spark, empty_dir).collect() == []


def test_summary_requires_all_inputs_and_reloads_overwritten_files(spark, tmp_path):
    (tmp_path / "suppliers.csv").write_text("supplier_id\nS1\n")
    # The malformed date is synthetic test data.
    (tmp_path / "purchase_orders.csv").write_text(
        "status,order_date,actual_delivery\nDelivered,2025-01-01,soon\n"
    )
    with pytest.raises(FileNotFoundError, match="anomaly_flags"):
        serving.serve_portfolio_summary(spark, str(tmp_path))
    for num_anomalies in (1, 2):
        (tmp_path / "anomaly_flags.csv").write_text(
            "is_anomaly\n" + "1\n" * num_anomalies
        )
        assert tuple(serving.serve_portfolio_summary(spark, str(tmp_path)).first()) == (
            1,
            1,
            0,
            0,
            0,
            0,
            num_anomalies,
        )


def test_summary_ignores_malformed_dates(spark, tmp_path):
    # The malformed dates are synthetic test data.
    delivery_dates = ["2025-01-11", "45123", "2025", "2025-03", "2025-03-04 junk"]
    records = "".join(
        f"Delivered,2025-01-01,{delivery_date}\n" for delivery_date in delivery_dates
    )
    (tmp_path / "purchase_orders.csv").write_text(
        f"status,order_date,actual_delivery\n{records}"
    )
    (tmp_path / "suppliers.csv").write_text("supplier_id\n")
    (tmp_path / "anomaly_flags.csv").write_text("is_anomaly\n")
    assert (
        serving.serve_portfolio_summary(spark, str(tmp_path))
        .first()
        .average_lead_time_days
        == 10
    )
