SELECT coalesce(s.risk_label, 'All') AS risk_label, count(*) AS supplier_count, avg(risk_score) AS mean_score,
       stddev_samp(risk_score) AS stddev_score, min(risk_score) AS min_score, quantile_cont(risk_score, 0.25) AS q1,
       quantile_cont(risk_score, 0.5) AS median, quantile_cont(risk_score, 0.75) AS q3, max(risk_score) AS max_score
FROM {{supplier_risk_scores}} s
GROUP BY ROLLUP (s.risk_label)
HAVING count(*) > 0
