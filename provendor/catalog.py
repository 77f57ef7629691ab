"""Registry of commands by category. Each command takes a session and a directory, and returns a DataFrame."""

from provendor.plans.jobs import (
    anomaly_detection,
    dashboard,
    end_to_end,
    forecasting,
    layouts,
    lead_time_training,
    loading,
    model_refresh,
    monitoring,
    order_changes,
    publishing,
    republishing,
    risk_classification,
    risk_refresh,
    serving,
)
from provendor.plans.reports import (
    checks,
    lead_times,
    orders,
    quality,
    relations,
    suppliers,
)
from provendor.sources import statements
from provendor.streaming import anomalies as anomaly_streams
from provendor.streaming import communications as contact_streams
from provendor.streaming import orders as order_streams
from provendor.streaming import receipts as receipt_streams

REPORTS_BY_CATEGORY = {
    "Data checks": (
        checks.table_row_counts,
        checks.check_required_values,
        checks.check_value_domains,
        checks.check_primary_keys,
        checks.check_foreign_keys,
        checks.check_lifecycle_rules,
        checks.audit_order_values,
        checks.audit_inspection_grades,
        checks.read_order_exports,
    ),
    "Orders and deliveries": (
        orders.executive_kpis,
        orders.order_kpis_by_filter,
        orders.sql_filtered_orders,
        orders.order_delivery_metrics,
        orders.completed_order_populations,
        orders.order_status_mix,
        orders.monthly_orders,
        orders.seasonal_order_ratio,
        orders.order_fulfillment,
        orders.open_order_backlog,
        orders.supplier_cost_variance,
        orders.monthly_price_drift,
        orders.top_on_time_suppliers,
        orders.top_suppliers_by_volume,
        orders.top_sla_breaches,
        orders.breach_concentration,
        orders.breach_streaks,
        orders.approx_material_sourcing,
    ),
    "Lead times": (
        lead_times.lead_time_by_category,
        lead_times.monthly_lead_time,
        lead_times.lead_time_variability,
        lead_times.lead_time_distribution,
        lead_times.seasonal_lead_time,
        lead_times.approx_lead_time_quantiles,
        lead_times.monthly_lead_time_series,
        lead_times.lead_time_features,
        lead_times.point_in_time_features,
        lead_times.lead_time_survival,
        lead_times.material_reorder_points,
    ),
    "Quality": (
        quality.defect_vs_delay,
        quality.defect_histogram,
        quality.defect_heatmap,
        quality.inspection_result_mix,
        quality.defect_by_category,
        quality.supplier_rejection_rate,
        quality.supplier_defect_trend,
        quality.defect_trend_significance,
        quality.defect_type_shift,
        quality.receipt_anomaly_features,
    ),
    "Communication and contracts": (
        relations.response_sla,
        relations.slowest_responders,
        relations.channel_mix,
        relations.stale_communications,
        relations.renewal_status_mix,
        relations.contract_timeline,
        relations.expiring_contracts,
        relations.renewal_exposure,
        relations.contract_sla_compliance,
        relations.contract_penalties,
        relations.contract_lapses,
    ),
    "Supplier risk": (
        suppliers.supplier_risk_features,
        suppliers.supplier_risk_scores,
        suppliers.risk_profile,
        suppliers.supplier_scorecard,
        suppliers.scorecard_page,
        suppliers.supplier_radar,
        suppliers.category_benchmark,
        suppliers.performance_ranking,
        suppliers.supplier_quadrants,
        suppliers.supplier_kpi_sheet,
        suppliers.open_orders_by_risk,
        suppliers.alternative_suppliers,
        suppliers.monthly_risk_history,
    ),
}

JOBS_BY_CATEGORY = {
    "Loading and publishing": (
        loading.load_csv_exports,
        loading.load_csv_folder,
        loading.load_large_csv_files,
        publishing.publish_base_tables,
        layouts.publish_monthly_archive,
        layouts.publish_bucketed_tables,
        republishing.republish_with_retention,
        order_changes.merge_order_updates,
        order_changes.order_change_history,
        risk_refresh.incremental_risk_refresh,
        monitoring.sync_alert_tickets,
        dashboard.refresh_dashboard,
        end_to_end.exports_to_dashboard,
    ),
    "Models": (
        model_refresh.refresh_model_outputs,
        lead_time_training.encode_lead_time_features,
        lead_time_training.train_lead_time_models,
        lead_time_training.lead_time_feature_importance,
        lead_time_training.predict_open_orders,
        lead_time_training.explain_lead_time_predictions,
        lead_time_training.lead_time_backtest,
        forecasting.lead_time_arima_fits,
        forecasting.forecast_top_suppliers,
        forecasting.forecast_all_suppliers,
        forecasting.forecast_backtest,
        forecasting.calibrate_forecast_bounds,
        risk_classification.classify_supplier_risk,
        risk_classification.risk_classifier_report,
        anomaly_detection.detect_receipt_anomalies,
        anomaly_detection.anomalies_by_risk_label,
        monitoring.monitor_feature_drift,
    ),
    "Serving": (
        serving.reload_portfolio_summary,
        serving.top_risk_suppliers,
        serving.top_anomalies,
    ),
    "Streams": (
        order_streams.stream_order_upsert,
        order_streams.stream_delivery_kpis,
        contact_streams.stream_response_sla,
        receipt_streams.stream_receipt_status,
        anomaly_streams.stream_anomaly_scoring,
    ),
}

# These commands require arguments besides the data directory, or read a job's output instead.
LOOKUPS_BY_CATEGORY = {
    "Looking things up": (
        statements.run_sql,
        checks.offending_rows,
        dashboard.read_panel,
        model_refresh.published_metrics,
        serving.published_forecasts,
        serving.serve_portfolio_summary,
        forecasting.published_calibration,
        publishing.published_violations,
        republishing.retained_scores,
        republishing.removable_versions,
        order_changes.orders_as_of,
    ),
}

COMMANDS_BY_CATEGORY = {
    **REPORTS_BY_CATEGORY,
    **JOBS_BY_CATEGORY,
    **LOOKUPS_BY_CATEGORY,
}
COMMANDS_BY_NAME = {
    func.__name__: func for funcs in COMMANDS_BY_CATEGORY.values() for func in funcs
}
