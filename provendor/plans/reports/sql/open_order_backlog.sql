WITH used AS (
    SELECT category, order_date, expected_delivery,
           CASE WHEN status = 'Pending' THEN DATE '2026-04-01' ELSE actual_delivery END AS closed_on
    FROM purchase_orders
    WHERE order_date IS NOT NULL AND category IS NOT NULL
      AND (status = 'Pending' OR (status IN ('Delivered', 'Delayed') AND actual_delivery > order_date))
), open_days AS (
    SELECT category, order_date, expected_delivery,
           unnest(range(greatest(order_date, DATE '2023-01-01'), least(closed_on, DATE '2026-04-01'),
                        INTERVAL 1 DAY))::DATE AS backlog_date
    FROM used
), grid AS (
    SELECT category, unnest(range(DATE '2023-01-01', DATE '2026-04-01', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT category FROM used)
)
SELECT category, backlog_date, count(order_date) AS open_orders,
       count(*) FILTER (backlog_date > expected_delivery) AS overdue_orders
FROM grid LEFT JOIN open_days USING (category, backlog_date)
GROUP BY category, backlog_date
