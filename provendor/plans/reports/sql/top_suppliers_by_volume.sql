SELECT (row_number() OVER (ORDER BY count(*) DESC, supplier_id))::INTEGER AS place, supplier_id, count(*) AS order_count
FROM {{training_orders}}
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
QUALIFY place <= 5
