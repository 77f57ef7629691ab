WITH waits AS (
    SELECT supplier_id, status = 'Pending' OR actual_delivery > DATE '2026-04-09' AS is_open,
           (CASE WHEN is_open THEN DATE '2026-04-09' ELSE actual_delivery END - order_date)::INTEGER AS duration_days
    FROM purchase_orders
    WHERE supplier_id IS NOT NULL AND order_date < DATE '2026-04-09'
      AND (status = 'Pending' OR (status IN ('Delivered', 'Delayed') AND actual_delivery > order_date))
), steps AS (
    SELECT supplier_id, duration_days,
           (sum(count(*)) OVER (PARTITION BY supplier_id ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT is_open) AS delivered_orders, count(*) FILTER (is_open) AS open_orders
    FROM waits
    GROUP BY supplier_id, duration_days
), curves AS (
    SELECT *, product(1 - delivered_orders / at_risk) OVER (PARTITION BY supplier_id ORDER BY duration_days) AS survival
    FROM steps
)
SELECT *, min(duration_days) FILTER (survival <= 0.500000001) OVER (PARTITION BY supplier_id) AS median_days
FROM curves
