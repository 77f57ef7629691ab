SELECT supplier_id, count(*) AS order_count, count(*) FILTER (status = 'Pending') AS open_orders,
       count(*) FILTER (completed) AS completed_orders,
       count(*) FILTER (completed AND actual_delivery > expected_delivery) AS sla_breach_count,
       round_even(10000 * count(*) FILTER (completed AND actual_delivery <= expected_delivery)
                  / nullif(completed_orders, 0), 0) / 100 AS on_time_rate
FROM (SELECT *, status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL AS completed FROM {{merged_orders}})
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
