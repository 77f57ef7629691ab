SELECT category, count(supplier_id) AS supplier_count, coalesce(avg(on_time_rate), 70) AS delivery,
       CASE WHEN count(supplier_id) = 0 THEN 70 ELSE greatest(0, 100 - 5 * avg(avg_defect_rate)) END AS quality,
       60::DOUBLE AS responsiveness, 65::DOUBLE AS cost_compliance, 90::DOUBLE AS fulfillment
FROM {{supplier_risk_scores}}
FULL JOIN (VALUES ('Raw Materials'), ('Packaging'), ('Electronics'), ('Logistics'), ('MRO')) AS listed (category)
    USING (category)
WHERE category IS NOT NULL
GROUP BY category
