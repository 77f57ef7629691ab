WITH used AS (
    SELECT category, (actual_delivery - order_date)::INTEGER AS lead_time,
           unnest([strftime(order_date, '%Y-%m'), 'All']) AS period_label
    FROM purchase_orders
    WHERE category IS NOT NULL AND actual_delivery > order_date
)
SELECT category, period_label, count(*) AS order_count,
       quantile_disc(lead_time, 0.25) AS q1, quantile_disc(lead_time, 0.5) AS median,
       quantile_disc(lead_time, 0.75) AS q3, quantile_disc(lead_time, 0.95) AS p95
FROM used
GROUP BY category, period_label
