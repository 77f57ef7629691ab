SELECT category, count(*) AS inspection_count, avg(defect_rate_pct) AS avg_defect_rate,
       avg(defect_rate_pct) FILTER (delay_days > 0) AS late_defect_rate,
       avg(defect_rate_pct) FILTER (delay_days <= 0) AS on_time_defect_rate,
       CASE WHEN count(DISTINCT defect_rate_pct) = 1 OR count(DISTINCT delay_days) = 1 THEN NULL
            WHEN abs(corr(defect_rate_pct, delay_days)) < 1e-9 THEN 0
            ELSE corr(defect_rate_pct, delay_days) END AS delay_correlation
FROM {{defect_vs_delay}}
WHERE defect_rate_pct IS NOT NULL AND category IS NOT NULL
GROUP BY category
