SELECT count(*) FILTER (month(order_date) IN (7, 8, 9)) AS peak_orders,
       count(order_date) - peak_orders AS other_orders,
       other_orders / 3 AS other_quarter_avg,
       peak_orders / greatest(other_quarter_avg, 1) AS peak_ratio
FROM purchase_orders
