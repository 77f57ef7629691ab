WITH response AS (
    SELECT supplier_id, avg(response_time_hours) AS waited
    FROM (SELECT DISTINCT * FROM communications)
    WHERE resolved = 'Yes'
    GROUP BY supplier_id
), quantities AS (
    SELECT supplier_id, sum(coalesce(received_quantity, 0)::DECIMAL(28, 8))::DOUBLE AS received,
           sum(quantity::DECIMAL(28, 8))::DOUBLE AS ordered
    FROM (SELECT DISTINCT * FROM goods_receipts) JOIN purchase_orders USING (po_id)
    GROUP BY supplier_id
)
SELECT supplier_id, on_time_rate AS delivery, greatest(0, 100 - 5 * avg_defect_rate) AS quality,
       least(greatest(100 - 1.5 * coalesce(waited, 48), 0), 100) AS responsiveness,
       100 - abs(risk_score - 50) AS cost_compliance,
       CASE WHEN ordered > 0 THEN least(100, 100 * received / ordered) ELSE 90 END AS fulfillment
FROM {{supplier_risk_scores}} LEFT JOIN response USING (supplier_id) LEFT JOIN quantities USING (supplier_id)
