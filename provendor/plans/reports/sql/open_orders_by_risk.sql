SELECT coalesce(s.risk_label, 'Inactive') AS risk_label, count(DISTINCT supplier_id) AS supplier_count,
       count(*) AS open_orders, count(*) FILTER (expected_delivery < DATE '2026-04-09') AS overdue_orders,
       coalesce(sum(total_value::DECIMAL(28, 6)), 0)::DOUBLE AS open_value
FROM purchase_orders LEFT JOIN {{supplier_risk_scores}} s USING (supplier_id)
WHERE status = 'Pending'
GROUP BY s.risk_label
