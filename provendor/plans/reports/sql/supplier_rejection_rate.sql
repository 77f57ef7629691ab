SELECT supplier_id, count(*) AS inspection_count, count(*) FILTER (inspection_result = 'Fail') AS failed_count,
       100 * failed_count / inspection_count AS rejection_rate_pct
FROM {{traced_inspections}}
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
