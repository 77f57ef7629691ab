-- The true counts that the sourcing report estimates.
SELECT material_name, period_label, count(*) AS order_count, count(DISTINCT supplier_id) AS supplier_count,
       count(DISTINCT supplier_id) FILTER (actual_delivery > expected_delivery) AS late_supplier_count
FROM (SELECT *, unnest([strftime(order_date, '%Y'), 'All']) AS period_label FROM purchase_orders)
WHERE material_name IS NOT NULL AND supplier_id IS NOT NULL AND order_date IS NOT NULL AND actual_delivery IS NOT NULL
GROUP BY material_name, period_label
