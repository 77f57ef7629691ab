WITH by_category AS (
    SELECT 'All' AS category_filter, * FROM {{orders_in_range}}
    UNION ALL
    SELECT category, * FROM {{orders_in_range}}
    WHERE category IN ('Raw Materials', 'Packaging', 'Electronics', 'Logistics', 'MRO')
), cells AS (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'All']) AS period_label,
           status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL AS completed
    FROM by_category
)
SELECT category_filter, period_label, count(*) AS order_count, count(DISTINCT supplier_id) AS supplier_count,
       count(*) FILTER (status = 'Pending') AS open_orders,
       coalesce(sum(total_value::DECIMAL(28, 6)), 0)::DOUBLE AS total_value,
       count(*) FILTER (completed) AS completed_orders,
       coalesce(round_even(1000 * count(*) FILTER (completed AND actual_delivery <= expected_delivery)
                           / nullif(completed_orders, 0), 0) / 10, 0) AS on_time_pct,
       coalesce(round_even(10 * sum(actual_delivery - order_date) FILTER (completed)
                           / completed_orders, 0) / 10, 0) AS avg_lead_time
FROM cells
GROUP BY category_filter, period_label
