WITH terms AS (
    SELECT * FROM contracts WHERE supplier_id IS NOT NULL AND start_date <= end_date
), lapses AS (
    SELECT DISTINCT supplier_id, end_date + 1 AS lapse_start,
           least((SELECT min(n.start_date) - 1 FROM terms n
                  WHERE n.supplier_id = t.supplier_id AND n.start_date > t.end_date), DATE '2026-04-09') AS lapse_end
    FROM terms t
    WHERE end_date < DATE '2026-04-09'
      AND NOT EXISTS (SELECT 1 FROM terms c
                      WHERE c.supplier_id = t.supplier_id AND t.end_date + 1 BETWEEN c.start_date AND c.end_date)
)
SELECT l.supplier_id, lapse_start, lapse_end, (lapse_end - lapse_start + 1)::INTEGER AS lapse_days,
       count(po_id) AS order_count, coalesce(sum(total_value::DECIMAL(28, 6)), 0)::DOUBLE AS order_value
FROM lapses l
LEFT JOIN purchase_orders o ON o.supplier_id = l.supplier_id AND order_date BETWEEN lapse_start AND lapse_end
GROUP BY l.supplier_id, lapse_start, lapse_end
