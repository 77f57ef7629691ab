WITH counts AS (
    SELECT supplier_id, count(*) FILTER (actual_delivery > expected_delivery) AS breach_count
    FROM {{orders_in_range}}
    WHERE supplier_id IS NOT NULL AND actual_delivery IS NOT NULL
    GROUP BY supplier_id
)
SELECT (row_number() OVER (ORDER BY breach_count DESC, supplier_id))::INTEGER AS place, supplier_id, name, breach_count
FROM counts LEFT JOIN suppliers USING (supplier_id)
QUALIFY place <= 15
