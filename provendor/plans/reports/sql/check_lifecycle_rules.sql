SELECT 'no_receipt' AS rule_name, po_id AS record_id
FROM purchase_orders ANTI JOIN goods_receipts USING (po_id) WHERE status IN ('Delivered', 'Delayed')
UNION
SELECT 'several_receipts', po_id
FROM purchase_orders JOIN goods_receipts USING (po_id) GROUP BY po_id HAVING count(DISTINCT receipt_id) > 1
UNION
SELECT 'completed_undated', po_id
FROM purchase_orders WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NULL
UNION
SELECT 'open_but_dated', po_id
FROM purchase_orders WHERE status IN ('Pending', 'Cancelled') AND actual_delivery IS NOT NULL
UNION
SELECT 'nonpositive_lead_time', po_id FROM purchase_orders WHERE actual_delivery <= order_date
UNION
SELECT 'no_inspection', receipt_id FROM goods_receipts ANTI JOIN quality_inspections USING (receipt_id)
UNION
SELECT 'several_inspections', receipt_id
FROM goods_receipts JOIN quality_inspections USING (receipt_id)
GROUP BY receipt_id HAVING count(DISTINCT inspection_id) > 1
UNION
SELECT 'unresolved_but_timed', comm_id FROM communications WHERE resolved = 'No' AND response_time_hours IS NOT NULL
UNION
SELECT 'start_not_before_end', contract_id FROM contracts WHERE start_date >= end_date
