WITH checked AS (
    SELECT 'purchase_orders' AS table_name, order_date AS day,
           [supplier_id IS NULL, material_name IS NULL, quantity IS NULL, unit_price IS NULL, order_date IS NULL,
            expected_delivery IS NULL, status IS NULL] AS missing,
           [status NOT IN ('Pending', 'Delivered', 'Delayed', 'Cancelled')] AS stray
    FROM purchase_orders
    UNION ALL
    SELECT 'goods_receipts', received_date,
           [po_id IS NULL, received_date IS NULL, received_quantity IS NULL, condition IS NULL],
           [condition NOT IN ('Accepted', 'Rejected', 'Partial')]
    FROM goods_receipts
    UNION ALL
    SELECT 'quality_inspections', inspection_date,
           [receipt_id IS NULL, inspection_date IS NULL, inspector_name IS NULL, defect_rate_pct IS NULL,
            inspection_result IS NULL],
           [defect_rate_pct NOT BETWEEN 0 AND 100, inspection_result NOT IN ('Pass', 'Fail', 'Conditional')]
    FROM quality_inspections
    UNION ALL
    SELECT 'communications', comm_date,
           [supplier_id IS NULL, comm_date IS NULL, channel IS NULL, subject IS NULL, resolved IS NULL],
           [channel NOT IN ('Email', 'Call', 'Meeting', 'Portal'),
            priority NOT IN ('Low', 'Normal', 'High', 'Critical'), resolved NOT IN ('Yes', 'No')]
    FROM communications
)
SELECT table_name, coalesce(strftime(day, '%Y-%m'), 'undated') AS month_label, count(*) AS row_count,
       min(day) AS first_date, max(day) AS last_date, sum(list_sum(missing::INTEGER[]))::BIGINT AS null_violations,
       coalesce(sum(list_sum(stray::INTEGER[])), 0)::BIGINT AS domain_violations
FROM checked
GROUP BY table_name, month_label
