"""Check rounded metrics against exact fractions. The SQL definitions partly use doubles, so they cannot verify this."""

from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from provendor.plans.reports import quality, suppliers
from provendor.sources.schemas import BASE_TABLES
from tests.support.rows import index_by_key


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_decimal_tables(data_dir):
    """Load each base table indexed by key, converting doubles to exact fractions of their decimal representation."""

    def convert_floats(row):
        return {
            name: Fraction(repr(value)) if isinstance(value, float) else value
            for name, value in row.items()
        }

    return {
        spec.name: {
            row[spec.key]: convert_floats(row)
            for row in pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()
        }
        for spec in BASE_TABLES
    }


def safe_divide(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def collect_feature_inputs(tables):
    """Collect the input values for the four rounded features, keyed by supplier ID and feature name."""
    orders = tables["purchase_orders"]
    receipts = tables["goods_receipts"]
    feature_inputs = defaultdict(list)
    for order in orders.values():
        if order["status"] in ("Delivered", "Delayed") and order["actual_delivery"]:
            on_time = (
                order["expected_delivery"] is not None
                and order["actual_delivery"] <= order["expected_delivery"]
            )
            feature_inputs[order["supplier_id"], "on_time_rate"].append(
                Fraction(100 * on_time)
            )
    for receipt in receipts.values():
        order = orders.get(receipt["po_id"])
        if (
            order
            and (ratio := safe_divide(receipt["received_quantity"], order["quantity"]))
            is not None
        ):
            feature_inputs[order["supplier_id"], "po_fulfillment_rate"].append(
                100 * min(max(ratio, 0), 1)
            )
    for inspection in tables["quality_inspections"].values():
        order = orders.get(receipts.get(inspection["receipt_id"], {}).get("po_id"))
        if order and inspection["defect_rate_pct"] is not None:
            feature_inputs[order["supplier_id"], "avg_defect_rate"].append(
                inspection["defect_rate_pct"]
            )
    for contact in tables["communications"].values():
        if contact["resolved"] == "Yes" and contact["response_time_hours"] is not None:
            feature_inputs[contact["supplier_id"], "response_time_avg_hours"].append(
                contact["response_time_hours"]
            )
    return feature_inputs


def test_risk_features_and_scores(spark, data_dir):
    defaults = {
        "on_time_rate": 50,
        "avg_defect_rate": 5,
        "response_time_avg_hours": 24,
        "po_fulfillment_rate": 90,
    }
    features = index_by_key(
        suppliers.supplier_risk_features(spark, data_dir), "supplier_id", *defaults
    )
    scores = index_by_key(
        suppliers.supplier_risk_scores(spark, data_dir), "supplier_id", "risk_score"
    )
    feature_inputs = collect_feature_inputs(load_decimal_tables(data_dir))
    for supplier_id, actual in features.items():
        series = [
            feature_inputs[supplier_id, name] or [default]
            for name, default in defaults.items()
        ]
        on_time, defects, hours, fulfilled = means = [
            round(Fraction(sum(values), len(values)), 2) for values in series
        ]
        performance = (
            3 * on_time
            + 3 * (100 - 5 * defects)
            + 2 * max(100 - hours / 2, 0)
            + 2 * fulfilled
        ) / 10
        assert actual == tuple(map(float, means))
        assert scores[supplier_id] == float(
            round(min(max(100 - performance, 0), 100), 2)
        )


def test_receipt_ratios(spark, data_dir):
    tables = load_decimal_tables(data_dir)
    for row in quality.receipt_anomaly_features(spark, data_dir).collect():
        order = tables["purchase_orders"][row.po_id]
        fulfillment = safe_divide(
            tables["goods_receipts"][row.receipt_id]["received_quantity"],
            order["quantity"],
        )
        price_ratio = safe_divide(
            order["unit_price"],
            tables["suppliers"][row.supplier_id]["baseline_price_index"],
        )
        assert row.fulfillment_ratio == (
            None if fulfillment is None else float(round(fulfillment, 4))
        )
        assert row.unit_price_vs_baseline == (
            None if price_ratio is None else float(round(price_ratio - 1, 4))
        )
