WITH terms AS (
    SELECT * FROM contracts WHERE supplier_id IS NOT NULL AND start_date <= end_date
), running_out AS (
    SELECT DISTINCT supplier_id, end_date AS covered_until
    FROM terms t
    WHERE end_date BETWEEN DATE '2026-04-09' AND DATE '2026-07-08'
      AND NOT EXISTS (SELECT 1 FROM terms c WHERE c.supplier_id = t.supplier_id AND c.end_date > t.end_date)
)
SELECT supplier_id, name, covered_until, (covered_until - DATE '2026-04-09')::INTEGER AS days_left,
       count(*) FILTER (status = 'Pending') AS open_orders,
       coalesce(sum(total_value::DECIMAL(28, 6))
                FILTER (order_date BETWEEN DATE '2025-04-10' AND DATE '2026-04-09'
                        AND status IS DISTINCT FROM 'Cancelled'), 0)::DOUBLE AS yearly_spend
FROM running_out LEFT JOIN suppliers USING (supplier_id) LEFT JOIN purchase_orders USING (supplier_id)
GROUP BY supplier_id, name, covered_until
