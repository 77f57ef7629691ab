WITH points AS (
    SELECT supplier_id, date_trunc('month', inspection_date)::DATE AS month,
           12 * year(min(inspection_date)) + month(min(inspection_date)) AS x, sum(rate)::DOUBLE / count(*) AS y
    FROM {{traced_inspections}}
    WHERE supplier_id IS NOT NULL AND inspection_date IS NOT NULL AND rate IS NOT NULL
    GROUP BY supplier_id, month
)
SELECT supplier_id, count(*)::INTEGER AS month_count, min(month) AS first_month, max(month) AS last_month,
       CASE WHEN abs(regr_slope(y, x)) < 1e-9 THEN 0 ELSE regr_slope(y, x) END AS slope,
       CASE WHEN max(y) - min(y) <= 1e-9 THEN NULL
            WHEN pow(corr(y, x), 2) < 1e-9 THEN 0
            ELSE pow(corr(y, x), 2) END AS r_squared
FROM points
GROUP BY supplier_id
HAVING count(*) >= 2
