SELECT category,
       count(*) FILTER (is_peak) AS peak_orders, avg(lead_time) FILTER (is_peak) AS peak_lead_time,
       count(*) FILTER (NOT is_peak) AS other_orders, avg(lead_time) FILTER (NOT is_peak) AS other_lead_time,
       peak_lead_time - other_lead_time AS extra_days
FROM (SELECT *, month(order_date) IN (7, 8, 9) AS is_peak, actual_delivery - order_date AS lead_time
      FROM purchase_orders)
WHERE status IN ('Delivered', 'Delayed') AND lead_time IS NOT NULL AND category IS NOT NULL
GROUP BY category
