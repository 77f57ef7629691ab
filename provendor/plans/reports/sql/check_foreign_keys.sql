SELECT 'purchase_orders' AS table_name, 'supplier_id' AS column_name, 'suppliers' AS parent_table,
       count(supplier_id) AS violations, count(DISTINCT supplier_id) AS missing_keys
FROM purchase_orders ANTI JOIN suppliers USING (supplier_id)
UNION ALL
SELECT 'communications', 'supplier_id', 'suppliers', count(supplier_id), count(DISTINCT supplier_id)
FROM communications ANTI JOIN suppliers USING (supplier_id)
UNION ALL
SELECT 'contracts', 'supplier_id', 'suppliers', count(supplier_id), count(DISTINCT supplier_id)
FROM contracts ANTI JOIN suppliers USING (supplier_id)
UNION ALL
SELECT 'goods_receipts', 'po_id', 'purchase_orders', count(po_id), count(DISTINCT po_id)
FROM goods_receipts ANTI JOIN purchase_orders USING (po_id)
UNION ALL
SELECT 'quality_inspections', 'receipt_id', 'goods_receipts', count(receipt_id), count(DISTINCT receipt_id)
FROM quality_inspections ANTI JOIN goods_receipts USING (receipt_id)
