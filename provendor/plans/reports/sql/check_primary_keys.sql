WITH checked (table_name, column_name) AS (
    VALUES ('suppliers', 'supplier_id'), ('purchase_orders', 'po_id'), ('goods_receipts', 'receipt_id'),
           ('quality_inspections', 'inspection_id'), ('communications', 'comm_id'), ('contracts', 'contract_id')
), ids AS (
    SELECT 'suppliers' AS table_name, supplier_id AS id FROM suppliers
    UNION ALL SELECT 'purchase_orders', po_id FROM purchase_orders
    UNION ALL SELECT 'goods_receipts', receipt_id FROM goods_receipts
    UNION ALL SELECT 'quality_inspections', inspection_id FROM quality_inspections
    UNION ALL SELECT 'communications', comm_id FROM communications
    UNION ALL SELECT 'contracts', contract_id FROM contracts
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id) AS nth FROM ids
)
SELECT table_name, column_name, count(nth) AS row_count, count(nth) - count(id) AS null_keys,
       count(DISTINCT id) AS distinct_keys,
       count(id) FILTER (nth = 2) AS repeated_keys,
       count(id) FILTER (nth > 1) AS surplus_rows
FROM checked LEFT JOIN numbered USING (table_name)
GROUP BY table_name, column_name
