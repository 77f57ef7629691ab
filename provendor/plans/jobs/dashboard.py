"""Compute and store the data for the five dashboard tabs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from provendor.models.anomalies import top_anomalies
from provendor.operators import (
    communications,
    contracts,
    deliveries,
    inspections,
    lead_times,
    orders,
    overview,
    scorecard,
)
from provendor.operators.filters import ALL, filter_orders
from provendor.operators.risk import build_supplier_profiles
from provendor.operators.totals import (
    build_contact_measures,
    build_order_measures,
    sum_by_dimensions,
)
from provendor.plans.jobs import anomaly_detection, forecasting
from provendor.plans.scope import DEFAULT_SCOPE, Scope
from provendor.session import run_concurrently
from provendor.sources.json_files import read_document, write_document
from provendor.sources.schemas import ANOMALY_FLAGS, BASE_TABLES, FORECASTS, TableSpec
from provendor.sources.scratch import resolve_output_folder, releases_scratch, stage
from provendor.sources.tables import Tables, pin_version, read_table, require_tables
from provendor.sources.versions import require_current_version, new_version

# Panels that only display output published by the model jobs.
MODEL_PANELS = ("lead_time_forecast", "top_anomalies")

Panels = dict[str, Callable[[], DataFrame]]


@releases_scratch
def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    model_dir: str | None = None,
    supplier_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Write one table per panel for ``scope`` and return row counts for the panels derived from the base tables.

    All panels are published atomically. No models are trained: the forecast and anomaly panels read from ``model_dir``
    and are empty if nothing is published there. ``supplier_ids`` selects the series in the two lead-time charts.
    """
    dashboard = _Dashboard(
        spark, pin_version(spark, data_dir), scope, model_dir, supplier_ids
    )
    with new_version(spark, resolve_output_folder(spark, output_dir)) as version:

        def write_panel(
            tab: str, panel: str, build_panel: Callable[[], DataFrame]
        ) -> dict:
            df = build_panel()
            path = f"{version}/{panel}.parquet"
            df.write.parquet(path)
            return {
                "panel": panel,
                "tab": tab,
                "row_count": spark.read.schema(df.schema).parquet(path).count(),
            }

        def write_tab(tab: str, get_panels: Callable[[], Panels]) -> list[dict]:
            return run_concurrently(
                spark,
                (partial(write_panel, tab, *panel) for panel in get_panels().items()),
            )

        tab_results = run_concurrently(
            spark, (partial(write_tab, *tab) for tab in dashboard.tabs().items())
        )
        write_document(
            spark,
            f"{version}/panels.json",
            [panel for tab in tab_results for panel in tab],
        )
    panels = read_document(
        spark, f"{version}/panels.json", "panel string, tab string, row_count bigint"
    )
    return panels.filter(~panels.panel.isin(*MODEL_PANELS))


def read_panel(spark: SparkSession, dashboard_dir: str, panel: str) -> DataFrame:
    """Read a panel from the current dashboard version."""
    return spark.read.parquet(
        f"{require_current_version(spark, dashboard_dir)}/{panel}.parquet"
    )


class _Dashboard:
    """Panel builders for each tab. Shared inputs are computed once and pre-aggregated to the coarsest common grain."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        scope: Scope,
        model_dir: str | None,
        supplier_ids: Sequence[str] | None,
    ):
        require_tables(spark, data_dir, BASE_TABLES)
        self.spark = spark
        self.scope = scope
        self.model_dir = model_dir
        self.charted = supplier_ids
        self.tables = Tables.read(spark, data_dir)
        aggregates = (
            sum_by_dimensions(
                build_order_measures(scope.orders(self.tables)),
                "category",
                "status",
                "month",
            ),
            sum_by_dimensions(
                build_order_measures(scope.orders_of_any_category(self.tables)),
                "supplier_id",
                "category",
            ),
            sum_by_dimensions(
                build_contact_measures(scope.communications(self.tables)),
                "supplier_id",
                "channel",
            ),
        )
        self.by_month, self.by_supplier, self.contacts = run_concurrently(
            spark, (partial(stage, df) for df in aggregates)
        )
        self.in_category = filter_orders(self.by_supplier, category=scope.category)

    def tabs(self) -> dict[str, Callable[[], Panels]]:
        return {
            "scorecard": self._scorecard,
            "quality": self._quality,
            "executive": self._executive,
            "lead_time": self._lead_time,
            "contracts": self._contracts,
        }

    def _executive(self) -> Panels:
        tables = self.tables
        kpi_inputs = (
            tables.suppliers,
            self.by_month,
            tables.inspections,
            tables.contracts,
            self.scope.today,
        )
        return {
            "executive_kpis": partial(overview.executive_kpis, *kpi_inputs),
            "top_on_time_suppliers": partial(
                deliveries.top_on_time_suppliers, self.in_category, tables.suppliers
            ),
            "order_status_mix": partial(orders.order_status_mix, self.by_month),
            "monthly_orders": partial(orders.monthly_orders, self.by_month),
            "lead_time_by_category": partial(
                lead_times.lead_time_by_category, self.by_month
            ),
        }

    def _scorecard(self) -> Panels:
        profiles = stage(build_supplier_profiles(self.tables))
        return {
            "supplier_scorecard": partial(scorecard.supplier_scorecard, profiles),
            "supplier_radar": partial(scorecard.supplier_radar, profiles),
            "category_benchmark": partial(scorecard.category_benchmark, profiles),
            "performance_ranking": partial(scorecard.performance_ranking, profiles),
            "supplier_quadrants": partial(scorecard.supplier_quadrants, profiles),
        }

    def _lead_time(self) -> Panels:
        suppliers = self.tables.suppliers
        orders_in_range = self.scope.orders_of_any_category(self.tables)
        categories = [self.scope.category or ALL]
        return {
            "monthly_lead_time": partial(
                lead_times.monthly_lead_time, orders_in_range, suppliers, self.charted
            ),
            "lead_time_variability": partial(
                lead_times.lead_time_variability,
                self.by_supplier,
                suppliers,
                categories,
            ),
            "lead_time_distribution": partial(
                lead_times.lead_time_distribution, orders_in_range
            ),
            "lead_time_forecast": self._forecast_panel,
        }

    def _forecast_panel(self) -> DataFrame:
        forecasts = self._model_output(forecasting.OUTPUT, FORECASTS)
        history = self.scope.orders_of_any_category(self.tables).join(
            forecasts, "supplier_id", "left_semi"
        )
        return lead_times.history_with_forecast(
            history, self.tables.suppliers, forecasts, self.charted
        )

    def _quality(self) -> Panels:
        enriched_inspections = stage(
            self.scope.inspections(self.tables).select(
                *(
                    "inspection_id",
                    "inspection_date",
                    "defect_rate_pct",
                    "inspection_result",
                ),
                *(
                    "po_id",
                    "supplier_id",
                    "category",
                    "quantity",
                    "expected_delivery",
                    "actual_delivery",
                ),
            )
        )
        return {
            "defect_histogram": partial(
                inspections.defect_histogram, enriched_inspections
            ),
            "defect_vs_delay": partial(
                inspections.defect_vs_delay, enriched_inspections
            ),
            "defect_heatmap": partial(
                inspections.defect_heatmap, enriched_inspections, self.tables.suppliers
            ),
            "inspection_result_mix": partial(
                inspections.inspection_result_mix, enriched_inspections
            ),
            "top_anomalies": lambda: top_anomalies(
                self._model_output(anomaly_detection.OUTPUT, ANOMALY_FLAGS)
            ),
        }

    def _contracts(self) -> Panels:
        suppliers = self.tables.suppliers
        contract_inputs = self.tables.contracts, suppliers, self.scope.today
        return {
            "slowest_responders": partial(
                communications.slowest_responders, self.contacts, suppliers
            ),
            "response_sla": partial(communications.response_sla, self.contacts),
            "channel_mix": partial(communications.channel_mix, self.contacts),
            "top_sla_breaches": partial(
                deliveries.top_sla_breaches, self.in_category, suppliers
            ),
            "contract_timeline": partial(contracts.contract_timeline, *contract_inputs),
            "expiring_contracts": partial(
                contracts.expiring_contracts, *contract_inputs
            ),
        }

    def _model_output(self, workflow: str, spec: TableSpec) -> DataFrame:
        if self.model_dir is None:
            return spec.empty(self.spark)
        return read_table(
            self.spark, f"{self.model_dir}/{workflow}", spec, optional=True
        )
