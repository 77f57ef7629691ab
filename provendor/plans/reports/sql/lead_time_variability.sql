WITH used AS (
    SELECT supplier_id, name, o.category AS ordered_in, s.category AS own, actual_delivery - order_date AS lead_time
    FROM {{orders_in_range}} o LEFT JOIN suppliers s USING (supplier_id)
    WHERE supplier_id IS NOT NULL AND actual_delivery > order_date
), filtered AS (
    SELECT 'All' AS category_filter, * FROM used
    UNION ALL
    SELECT own, * FROM used u
    WHERE own IN ('Raw Materials', 'Packaging', 'Electronics', 'Logistics', 'MRO')
      AND (ordered_in = own OR NOT EXISTS (SELECT 1 FROM used other WHERE other.ordered_in = u.own))
)
SELECT category_filter, supplier_id, name, count(*) AS order_count, stddev_samp(lead_time) AS lead_time_stddev,
       count(*) * sum(lead_time * lead_time) - sum(lead_time) * sum(lead_time) > 49 * count(*) * (count(*) - 1)
           AS is_unpredictable
FROM filtered
GROUP BY category_filter, supplier_id, name
HAVING count(*) >= 2
