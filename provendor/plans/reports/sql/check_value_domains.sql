SELECT 'purchase_orders' AS table_name, 'status' AS column_name,
       count(*) AS violations, count(DISTINCT status) AS distinct_bad_values
FROM purchase_orders WHERE status NOT IN ('Pending', 'Delivered', 'Delayed', 'Cancelled')
UNION ALL
SELECT 'goods_receipts', 'condition', count(*), count(DISTINCT condition)
FROM goods_receipts WHERE condition NOT IN ('Accepted', 'Rejected', 'Partial')
UNION ALL
SELECT 'quality_inspections', 'defect_rate_pct', count(*), count(DISTINCT defect_rate_pct)
FROM quality_inspections WHERE defect_rate_pct NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'quality_inspections', 'inspection_result', count(*), count(DISTINCT inspection_result)
FROM quality_inspections WHERE inspection_result NOT IN ('Pass', 'Fail', 'Conditional')
UNION ALL
SELECT 'communications', 'channel', count(*), count(DISTINCT channel)
FROM communications WHERE channel NOT IN ('Email', 'Call', 'Meeting', 'Portal')
UNION ALL
SELECT 'communications', 'priority', count(*), count(DISTINCT priority)
FROM communications WHERE priority NOT IN ('Low', 'Normal', 'High', 'Critical')
UNION ALL
SELECT 'communications', 'resolved', count(*), count(DISTINCT resolved)
FROM communications WHERE resolved NOT IN ('Yes', 'No')
UNION ALL
SELECT 'contracts', 'renewal_status', count(*), count(DISTINCT renewal_status)
FROM contracts WHERE renewal_status NOT IN ('Active', 'Expired', 'Renewed', 'Under Review')
