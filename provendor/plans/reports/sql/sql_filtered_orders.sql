SELECT po_id, supplier_id, name, country, order_date, status, total_value
FROM purchase_orders o LEFT JOIN suppliers USING (supplier_id)
WHERE year(order_date) = 2025 AND o.category = 'Electronics'
