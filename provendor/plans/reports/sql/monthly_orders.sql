SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
       coalesce(sum(total_value::DECIMAL(28, 6)), 0)::DOUBLE AS total_value
FROM {{orders_in_range}}
GROUP BY month
