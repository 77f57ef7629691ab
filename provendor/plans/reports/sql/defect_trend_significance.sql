WITH points AS (
    SELECT supplier_id, date_trunc('month', inspection_date) AS month,
           round_even((100 * sum(rate))::DOUBLE / count(*), 0) AS y
    FROM {{traced_inspections}}
    WHERE supplier_id IS NOT NULL AND inspection_date IS NOT NULL AND rate IS NOT NULL
    GROUP BY supplier_id, month
), variances AS (
    SELECT supplier_id, sum(t)::INTEGER AS n,
           (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
    FROM (SELECT supplier_id, count(*) AS t FROM points GROUP BY supplier_id, y)
    GROUP BY supplier_id
), scores AS (
    SELECT supplier_id, n AS month_count, sum(sign(b.y - a.y))::BIGINT AS s_statistic,
           CASE WHEN s_statistic = 0 THEN 0 ELSE (s_statistic - sign(s_statistic)) / sqrt(variance) END AS z_score
    FROM points a JOIN points b USING (supplier_id) JOIN variances USING (supplier_id)
    WHERE a.month < b.month AND n >= 12
    GROUP BY supplier_id, n, variance
), tails AS (
    -- The normal density beyond the score, integrated by Simpson's rule in steps of 1/500.
    SELECT supplier_id, month_count, s_statistic, z_score,
           fsum(CASE WHEN k = 0 THEN 1 ELSE 2 + 2 * (k % 2) END * exp(-pow(abs(z_score) + k / 500, 2) / 2))
               * sqrt(2 / pi()) / 1500 AS p_value
    FROM scores, range(5000) AS steps(k)
    GROUP BY supplier_id, month_count, s_statistic, z_score
), ranked AS (
    SELECT *, count(*) OVER () * p_value / row_number() OVER (ORDER BY p_value) AS scaled FROM tails
)
SELECT *, CASE WHEN q_value > 0.05 THEN 'Unclear' WHEN s_statistic < 0 THEN 'Improving' ELSE 'Worsening' END AS trend
FROM (SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS q_value FROM ranked)
