WITH rates AS (
    SELECT supplier_id, count(*) AS completed_orders,
           round_even(1000 * count(*) FILTER (actual_delivery <= expected_delivery) / count(*), 0) / 10 AS on_time_pct
    FROM {{orders_in_range}}
    WHERE supplier_id IS NOT NULL AND status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL
    GROUP BY supplier_id
)
SELECT (row_number() OVER (ORDER BY on_time_pct DESC, supplier_id))::INTEGER AS place,
       supplier_id, name, completed_orders, on_time_pct, on_time_pct >= 85 AS meets_benchmark
FROM rates LEFT JOIN suppliers USING (supplier_id)
QUALIFY place <= 10
