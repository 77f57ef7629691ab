WITH changed_orders AS {{merged_orders}}
SELECT supplier_id, a.risk_score AS old_score, b.risk_score AS new_score, a.risk_label AS old_label,
       b.risk_label AS new_label
FROM {{supplier_risk_scores}} a
JOIN (WITH purchase_orders AS (SELECT * FROM changed_orders) SELECT * FROM {{supplier_risk_scores}}) b
    USING (supplier_id)
WHERE a.risk_score != b.risk_score OR a.risk_label != b.risk_label
