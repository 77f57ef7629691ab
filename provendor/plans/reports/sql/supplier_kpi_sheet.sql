SELECT supplier_id, on_time_rate, avg_lead_time_days, lead_time_variance, rejection_rate_pct, performance_score,
       avg_cost_variance_pct, response_time_avg_hours, sla_breach_count, po_fulfillment_rate,
       (SELECT count(*) FROM contracts c
        WHERE c.supplier_id = f.supplier_id AND end_date BETWEEN DATE '2026-04-09' AND DATE '2026-05-09')
           AS expiring_contracts,
       (SELECT count(*) FROM purchase_orders o WHERE o.supplier_id = f.supplier_id AND status = 'Pending')
           AS open_orders,
       coalesce(stale_count, 0) AS stale_count
FROM {{supplier_risk_features}} f
JOIN {{performance_ranking}} USING (supplier_id)
LEFT JOIN {{supplier_rejection_rate}} USING (supplier_id)
LEFT JOIN {{supplier_cost_variance}} USING (supplier_id)
LEFT JOIN {{stale_communications}} USING (supplier_id)
