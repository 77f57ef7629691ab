WITH observed AS (
    SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, count(*) AS orders, avg(lead_time) AS mean
    FROM {{training_orders}}
    WHERE supplier_id IS NOT NULL
    GROUP BY supplier_id, month
), grid AS (
    SELECT supplier_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM observed
    GROUP BY supplier_id
    HAVING count(*) >= 12
)
SELECT g.supplier_id, g.month, CASE WHEN a.month = g.month THEN a.orders ELSE 0 END AS order_count,
       a.mean + (b.mean - a.mean) * date_diff('month', a.month, g.month)
                / greatest(date_diff('month', a.month, b.month), 1) AS lead_time
FROM grid g
ASOF JOIN observed a ON a.supplier_id = g.supplier_id AND g.month >= a.month
ASOF JOIN observed b ON b.supplier_id = g.supplier_id AND g.month <= b.month
