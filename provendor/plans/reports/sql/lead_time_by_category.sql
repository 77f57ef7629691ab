SELECT category, count(*) AS order_count,
       round_even(10 * sum(actual_delivery - order_date) / count(*), 0) / 10 AS avg_lead_time
FROM {{orders_in_range}}
WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL AND category IS NOT NULL
GROUP BY category
