WITH lined_up AS (
    SELECT supplier_id, po_id, actual_delivery, actual_delivery - expected_delivery AS delay,
           count(*) FILTER (actual_delivery <= expected_delivery) OVER by_delivery AS timely_so_far,
           lead(po_id) OVER by_delivery IS NULL AS is_last
    FROM purchase_orders
    WHERE supplier_id IS NOT NULL AND expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL
    WINDOW by_delivery AS (PARTITION BY supplier_id ORDER BY actual_delivery, po_id)
)
SELECT supplier_id, first(po_id ORDER BY actual_delivery, po_id) AS first_po_id,
       min(actual_delivery) AS first_delivery, max(actual_delivery) AS last_delivery, count(*) AS streak_length,
       sum(delay)::BIGINT AS total_delay_days, bool_or(is_last) AS is_ongoing
FROM lined_up
WHERE delay > 0
GROUP BY supplier_id, timely_so_far
HAVING count(*) >= 3
