SELECT receipt_id, po_id, received_date, count(inspection_id) OVER (PARTITION BY receipt_id) AS inspection_count,
       inspection_id, inspection_result, defect_rate_pct,
       (inspection_date - received_date)::INTEGER AS days_to_inspection
FROM (SELECT DISTINCT * FROM goods_receipts) LEFT JOIN (SELECT DISTINCT * FROM quality_inspections) USING (receipt_id)
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY inspection_date DESC NULLS LAST, inspection_id DESC) = 1
