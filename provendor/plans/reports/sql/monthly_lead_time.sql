SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, coalesce(name, supplier_id) AS supplier_name,
       count(*) AS order_count, avg(actual_delivery - order_date) AS avg_lead_time
FROM {{orders_in_range}} LEFT JOIN suppliers USING (supplier_id)
WHERE supplier_id IS NOT NULL AND actual_delivery > order_date
GROUP BY supplier_id, month, supplier_name
