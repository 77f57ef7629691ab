SELECT 'executive_kpis' AS panel, 'executive' AS tab, count(*) AS row_count FROM {{executive_kpis}}
UNION ALL SELECT 'top_on_time_suppliers', 'executive', count(*) FROM {{top_on_time_suppliers}}
UNION ALL SELECT 'order_status_mix', 'executive', count(*) FROM {{order_status_mix}}
UNION ALL SELECT 'monthly_orders', 'executive', count(*) FROM {{monthly_orders}}
UNION ALL SELECT 'lead_time_by_category', 'executive', count(*) FROM {{lead_time_by_category}}
UNION ALL SELECT 'supplier_scorecard', 'scorecard', count(*) FROM {{supplier_scorecard}}
UNION ALL SELECT 'supplier_radar', 'scorecard', count(*) FROM {{supplier_radar}}
UNION ALL SELECT 'category_benchmark', 'scorecard', count(*) FROM {{category_benchmark}}
UNION ALL SELECT 'performance_ranking', 'scorecard', count(*) FROM {{performance_ranking}}
UNION ALL SELECT 'supplier_quadrants', 'scorecard', count(*) FROM {{supplier_quadrants}}
UNION ALL SELECT 'monthly_lead_time', 'lead_time', count(*) FROM {{monthly_lead_time}}
UNION ALL SELECT 'lead_time_variability', 'lead_time', count(*) FROM {{lead_time_variability}}
          WHERE category_filter = 'All'
UNION ALL SELECT 'lead_time_distribution', 'lead_time', count(*) FROM {{lead_time_distribution}}
UNION ALL SELECT 'defect_histogram', 'quality', count(*) FROM {{defect_histogram}}
UNION ALL SELECT 'defect_vs_delay', 'quality', count(*) FROM {{defect_vs_delay}}
UNION ALL SELECT 'defect_heatmap', 'quality', count(*) FROM {{defect_heatmap}}
UNION ALL SELECT 'inspection_result_mix', 'quality', count(*) FROM {{inspection_result_mix}}
UNION ALL SELECT 'slowest_responders', 'contracts', count(*) FROM {{slowest_responders}}
UNION ALL SELECT 'response_sla', 'contracts', count(*) FROM {{response_sla}}
UNION ALL SELECT 'channel_mix', 'contracts', count(*) FROM {{channel_mix}}
UNION ALL SELECT 'contract_timeline', 'contracts', count(*) FROM {{contract_timeline}}
UNION ALL SELECT 'expiring_contracts', 'contracts', count(*) FROM {{expiring_contracts}}
UNION ALL SELECT 'top_sla_breaches', 'contracts', count(*) FROM {{top_sla_breaches}}
