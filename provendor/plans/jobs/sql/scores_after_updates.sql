-- Each active supplier's order counts and risk score, once the order updates are merged.
WITH changed_orders AS {{merged_orders}}
SELECT supplier_id, count(po_id) AS order_count, count(*) FILTER (status = 'Pending') AS open_orders, risk_score,
       risk_label
FROM (WITH purchase_orders AS (SELECT * FROM changed_orders) SELECT * FROM {{supplier_risk_scores}})
LEFT JOIN changed_orders USING (supplier_id)
GROUP BY supplier_id, risk_score, risk_label
