SELECT 'suppliers' AS table_name, count(*) AS row_count FROM suppliers
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'goods_receipts', count(*) FROM goods_receipts
UNION ALL SELECT 'quality_inspections', count(*) FROM quality_inspections
UNION ALL SELECT 'communications', count(*) FROM communications
UNION ALL SELECT 'contracts', count(*) FROM contracts
