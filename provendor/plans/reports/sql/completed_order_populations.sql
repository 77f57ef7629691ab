SELECT population, count(po_id) AS order_count,
       count(*) FILTER (actual_delivery <= expected_delivery) AS on_time_orders,
       avg(actual_delivery - order_date) AS avg_lead_time
FROM (VALUES ('status'), ('arrived'), ('completed'), ('positive'), ('training')) AS names (population)
LEFT JOIN (
    SELECT 'status' AS population, * FROM purchase_orders WHERE status IN ('Delivered', 'Delayed')
    UNION ALL SELECT 'arrived', * FROM purchase_orders WHERE actual_delivery IS NOT NULL
    UNION ALL SELECT 'completed', * FROM purchase_orders
              WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL
    UNION ALL SELECT 'positive', * FROM purchase_orders WHERE actual_delivery > order_date
    UNION ALL SELECT 'training', * EXCLUDE (lead_time) FROM {{training_orders}}
) USING (population)
GROUP BY population
