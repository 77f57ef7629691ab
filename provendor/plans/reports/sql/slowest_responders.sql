WITH means AS (
    SELECT supplier_id, count(*) AS contact_count,
           sum(round(1e6 * response_time_hours)) / (1e6 * count(*)) AS avg_response_hours
    FROM {{contacts_in_range}}
    WHERE supplier_id IS NOT NULL AND resolved = 'Yes' AND response_time_hours IS NOT NULL
    GROUP BY supplier_id
)
SELECT (row_number() OVER (ORDER BY avg_response_hours DESC, supplier_id))::INTEGER AS place,
       supplier_id, name, contact_count, avg_response_hours, avg_response_hours > 24 AS over_sla
FROM means LEFT JOIN suppliers USING (supplier_id)
QUALIFY place <= 10
