WITH used AS (
    SELECT category, (actual_delivery - order_date)::INTEGER AS lead_time
    FROM {{orders_in_range}}
    WHERE actual_delivery > order_date AND category IN ('Raw Materials', 'Packaging', 'Electronics', 'Logistics', 'MRO')
), boxes AS (
    SELECT category, quantile_cont(lead_time, 0.25) AS q1, quantile_cont(lead_time, 0.5) AS median,
           quantile_cont(lead_time, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM used
    GROUP BY category
)
SELECT category, count(*) AS order_count, q1, median, q3,
       min(lead_time) FILTER (lead_time >= low) AS lower_whisker,
       max(lead_time) FILTER (lead_time <= high) AS upper_whisker,
       count(*) FILTER (lead_time NOT BETWEEN low AND high) AS outlier_count
FROM used JOIN boxes USING (category)
GROUP BY category, q1, median, q3
