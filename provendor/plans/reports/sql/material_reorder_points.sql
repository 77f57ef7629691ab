WITH recent AS (
    SELECT * FROM purchase_orders
    WHERE material_name IS NOT NULL AND status IN ('Pending', 'Delivered', 'Delayed')
      AND order_date BETWEEN DATE '2026-04-09' - 364 AND DATE '2026-04-09'
), lead_times AS (
    SELECT material_name, count(*) AS completed_orders, avg(actual_delivery - order_date) AS l,
           stddev_samp(actual_delivery - order_date) AS v
    FROM recent
    WHERE status != 'Pending' AND actual_delivery > order_date
    GROUP BY material_name
    HAVING count(*) >= 2
), daily AS (
    SELECT material_name, coalesce(sum(quantity) FILTER (quantity > 0), 0) AS demand
    FROM (SELECT material_name, DATE '2026-04-09' - unnest(range(365))::INTEGER AS order_date FROM lead_times)
    LEFT JOIN recent USING (material_name, order_date)
    GROUP BY material_name, order_date
)
SELECT material_name, completed_orders, d AS avg_daily_demand, s AS demand_stddev, l AS avg_lead_time,
       v AS lead_time_stddev, 1.645 * sqrt(l * s * s + d * d * v * v) AS safety_stock,
       1.645 * sqrt(l * s * s) AS steady_safety_stock, d * l + safety_stock AS reorder_point
FROM lead_times
JOIN (SELECT material_name, avg(demand) AS d, stddev_samp(demand) AS s FROM daily GROUP BY material_name)
    USING (material_name)
