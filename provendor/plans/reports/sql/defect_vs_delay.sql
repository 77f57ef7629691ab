SELECT inspection_id, po_id, supplier_id, category, quantity, inspection_date, defect_rate_pct,
       (actual_delivery - expected_delivery)::INTEGER AS delay_days
FROM {{inspections_in_range}}
WHERE delay_days IS NOT NULL
