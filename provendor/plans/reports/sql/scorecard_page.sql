SELECT row_number() OVER (ORDER BY risk_score DESC, supplier_id) AS place, count(*) OVER () AS matching_rows, *
FROM {{supplier_scorecard}}
WHERE risk_label = 'High'
QUALIFY place BETWEEN 11 AND 20
