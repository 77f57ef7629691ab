WITH filled AS (
    SELECT 'suppliers' AS table_name, count(*) AS row_count, count(COLUMNS(['name', 'category', 'country']))
    FROM suppliers
    UNION ALL BY NAME
    SELECT 'purchase_orders' AS table_name, count(*) AS row_count,
           count(COLUMNS(['supplier_id', 'material_name', 'quantity', 'unit_price', 'order_date', 'expected_delivery',
                          'status']))
    FROM purchase_orders
    UNION ALL BY NAME
    SELECT 'goods_receipts' AS table_name, count(*) AS row_count,
           count(COLUMNS(['po_id', 'received_date', 'received_quantity', 'condition']))
    FROM goods_receipts
    UNION ALL BY NAME
    SELECT 'quality_inspections' AS table_name, count(*) AS row_count,
           count(COLUMNS(['receipt_id', 'inspection_date', 'inspector_name', 'defect_rate_pct', 'inspection_result']))
    FROM quality_inspections
    UNION ALL BY NAME
    SELECT 'communications' AS table_name, count(*) AS row_count,
           count(COLUMNS(['supplier_id', 'comm_date', 'channel', 'subject', 'resolved']))
    FROM communications
    UNION ALL BY NAME
    SELECT 'contracts' AS table_name, count(*) AS row_count,
           count(COLUMNS(['supplier_id', 'start_date', 'end_date', 'value_inr', 'sla_lead_time_days',
                          'renewal_status']))
    FROM contracts
)
SELECT table_name, column_name, row_count, row_count - present AS violations
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
