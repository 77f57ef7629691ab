SELECT inspection_result, count(*) AS inspection_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {{inspections_in_range}}
WHERE inspection_result IS NOT NULL
GROUP BY inspection_result
