-- The figures of the lead-time backtest that do not depend on a model.
WITH usable AS (
    SELECT o.order_date, actual_delivery, lead_time, actual_delivery - expected_delivery AS error
    FROM {{point_in_time_features}} JOIN purchase_orders o USING (po_id)
    WHERE prior_orders > 0 AND quantity IS NOT NULL AND unit_price IS NOT NULL AND expected_delivery IS NOT NULL
)
SELECT (SELECT count(*) FROM usable WHERE actual_delivery < DATE '2025-07-01') AS train_rows, count(*) AS test_rows,
       sqrt(avg(error * error)) AS promise_rmse, avg(abs(error)) AS promise_mae,
       1 - avg(error * error) / nullif(var_pop(lead_time), 0) AS promise_r2
FROM usable
WHERE order_date >= DATE '2025-07-01'
