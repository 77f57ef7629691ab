WITH scored AS (
    SELECT supplier_id, material_name, status, actual_delivery, unit_price, risk_score, risk_label
    FROM purchase_orders JOIN {{supplier_risk_scores}} USING (supplier_id)
    WHERE material_name IS NOT NULL
), needs AS (
    SELECT supplier_id, material_name, risk_score, count(*) AS open_orders
    FROM scored WHERE risk_label = 'High' AND status = 'Pending' GROUP BY ALL
), candidates AS (
    SELECT supplier_id AS alternative_id, material_name AS material, risk_score AS alternative_score,
           count(*) AS completed_orders, avg(unit_price) AS avg_unit_price
    FROM scored
    WHERE risk_label IN ('Low', 'Medium') AND status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_id, material_name,
       count(alternative_id) OVER (PARTITION BY supplier_id, material_name
                                   ORDER BY alternative_score, completed_orders DESC, alternative_id)::INTEGER AS place,
       open_orders, risk_score, alternative_id, alternative_score, completed_orders, avg_unit_price
FROM needs LEFT JOIN candidates ON material = material_name AND alternative_score < risk_score
QUALIFY place <= 3
