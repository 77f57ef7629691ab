-- Every export record of a base table with its outcome, and its fields by name in the map f.
WITH rules (table_name, key, link, required) AS (
    VALUES ('suppliers', 'supplier_id', NULL, ['name', 'category', 'country']),
           ('purchase_orders', 'po_id', 'supplier_id',
            ['supplier_id', 'material_name', 'quantity', 'unit_price', 'order_date', 'expected_delivery', 'status']),
           ('goods_receipts', 'receipt_id', 'po_id', ['po_id', 'received_date', 'received_quantity', 'condition']),
           ('quality_inspections', 'inspection_id', 'receipt_id',
            ['receipt_id', 'inspection_date', 'inspector_name', 'defect_rate_pct', 'inspection_result']),
           ('communications', 'comm_id', 'supplier_id', ['supplier_id', 'comm_date', 'channel', 'subject', 'resolved']),
           ('contracts', 'contract_id', 'supplier_id',
            ['supplier_id', 'start_date', 'end_date', 'value_inr', 'sla_lead_time_days', 'renewal_status'])
), records AS (
    SELECT line_id, bool_or(is_unreadable) AS is_unreadable,
           map_concat(MAP {'resolved': 'No', 'is_active': '1'}, map_from_entries(list((name, as_text)))) AS f,
           bool_or(CASE name
               WHEN 'status' THEN as_text NOT IN ('Pending', 'Delivered', 'Delayed', 'Cancelled')
               WHEN 'condition' THEN as_text NOT IN ('Accepted', 'Rejected', 'Partial')
               WHEN 'defect_rate_pct' THEN as_double NOT BETWEEN 0 AND 100
               WHEN 'inspection_result' THEN as_text NOT IN ('Pass', 'Fail', 'Conditional')
               WHEN 'channel' THEN as_text NOT IN ('Email', 'Call', 'Meeting', 'Portal')
               WHEN 'priority' THEN as_text NOT IN ('Low', 'Normal', 'High', 'Critical')
               WHEN 'resolved' THEN as_text NOT IN ('Yes', 'No')
               WHEN 'renewal_status' THEN as_text NOT IN ('Active', 'Expired', 'Renewed', 'Under Review')
           END) AS is_invalid
    FROM {{export_fields}}
    GROUP BY line_id
), faulted AS (
    SELECT line_id, table_name, f, f[key] AS id, f[link] AS parent_id,
           CASE WHEN f IS NULL THEN 'malformed'
                WHEN is_unreadable THEN 'unreadable'
                WHEN f[key] IS NULL OR len([name FOR name IN required IF f[name] IS NULL]) > 0 THEN 'missing'
                WHEN is_invalid THEN 'invalid' END AS fault
    FROM export_lines JOIN rules USING (table_name) LEFT JOIN records USING (line_id)
), firsts AS (
    SELECT line_id, table_name, id, parent_id
    FROM faulted
    WHERE fault IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY table_name, id)
), level1 AS (
    SELECT * FROM firsts WHERE table_name = 'suppliers'
), level2 AS (
    SELECT * FROM firsts
    WHERE table_name IN ('purchase_orders', 'communications', 'contracts') AND parent_id IN (SELECT id FROM level1)
), level3 AS (
    SELECT * FROM firsts
    WHERE table_name = 'goods_receipts' AND parent_id IN (SELECT id FROM level2 WHERE table_name = 'purchase_orders')
), level4 AS (
    SELECT * FROM firsts WHERE table_name = 'quality_inspections' AND parent_id IN (SELECT id FROM level3)
), loaded AS (
    FROM level1 UNION ALL FROM level2 UNION ALL FROM level3 UNION ALL FROM level4
)
SELECT line_id, table_name, f,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_id IN (SELECT line_id FROM loaded) THEN 'loaded'
            WHEN line_id IN (SELECT line_id FROM firsts) THEN 'orphan'
            ELSE 'duplicate' END AS outcome
FROM faulted
