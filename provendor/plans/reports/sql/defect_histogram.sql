SELECT (2 * floor(defect_rate_pct / 2))::BIGINT AS bin_start, count(*) AS inspection_count,
       count(*) FILTER (defect_rate_pct > 5) AS above_acceptable,
       count(*) FILTER (defect_rate_pct > 10) AS above_critical
FROM {{inspections_in_range}}
WHERE defect_rate_pct IS NOT NULL
GROUP BY bin_start
