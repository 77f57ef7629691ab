-- The figures of the portfolio summary that do not depend on the anomaly detector.
SELECT (SELECT count(*) FROM suppliers WHERE is_active = 1) AS active_suppliers,
       count(*) FILTER (closed) AS completed_purchase_orders,
       round_even(10000 * count(*) FILTER (closed AND actual_delivery <= expected_delivery)
                  / greatest(completed_purchase_orders, 1), 0) / 100 AS on_time_delivery_pct,
       coalesce(round_even(100 * sum(actual_delivery - order_date) FILTER (closed)
                           / count(actual_delivery - order_date) FILTER (closed), 0) / 100, 0)
           AS average_lead_time_days,
       count(*) FILTER (status = 'Pending') AS open_purchase_orders,
       count(*) FILTER (status = 'Delayed') AS delayed_orders
FROM (SELECT *, status IN ('Delivered', 'Delayed') AS closed FROM purchase_orders)
