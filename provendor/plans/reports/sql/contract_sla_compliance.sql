WITH worst AS (
    SELECT po_id, max(defect_rate_pct) AS defect_rate
    FROM (SELECT DISTINCT * FROM goods_receipts) JOIN quality_inspections USING (receipt_id)
    GROUP BY po_id
)
SELECT o.po_id, o.supplier_id, contract_id, (actual_delivery - order_date)::INTEGER AS lead_time, defect_rate,
       lead_time > sla_lead_time_days AS lead_time_breach, defect_rate > sla_defect_limit_pct AS defect_breach
FROM purchase_orders o
LEFT JOIN worst USING (po_id)
LEFT JOIN contracts c ON c.supplier_id = o.supplier_id AND order_date BETWEEN start_date AND end_date
WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.po_id ORDER BY start_date DESC, contract_id) = 1
