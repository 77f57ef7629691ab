SELECT supplier_id, count(*) AS stale_count, count(*) FILTER (priority IN ('High', 'Critical')) AS urgent_count,
       (DATE '2026-04-09' - min(comm_date))::INTEGER AS oldest_age_days
FROM (SELECT DISTINCT * FROM communications)
WHERE supplier_id IS NOT NULL AND resolved = 'No' AND comm_date <= DATE '2026-04-06'
GROUP BY supplier_id
