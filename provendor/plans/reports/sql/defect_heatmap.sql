WITH used AS (
    SELECT name, date_trunc('month', inspection_date)::DATE AS month, rate
    FROM {{inspections_in_range}} JOIN suppliers USING (supplier_id)
    WHERE rate IS NOT NULL AND expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL AND name IS NOT NULL
), worst AS (
    SELECT name, (sum(rate) * 100000000)::HUGEINT / (count(*) * 100000000) AS overall_defect_rate
    FROM used
    GROUP BY name
    ORDER BY overall_defect_rate DESC, name
    LIMIT 15
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT month) FROM used SEMI JOIN worst USING (name)
                      WHERE month IS NOT NULL)) AS month
    FROM worst
)
SELECT name, month, count(rate) AS inspection_count, coalesce(avg(rate::DOUBLE), 0) AS avg_defect_rate,
       overall_defect_rate
FROM grid LEFT JOIN used USING (name, month)
GROUP BY name, month, overall_defect_rate
