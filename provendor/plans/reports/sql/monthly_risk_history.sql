WITH grid AS (
    SELECT supplier_id, last_day(unnest(range(DATE '2023-01-01', DATE '2026-04-01', INTERVAL 1 MONTH))) AS month_end
    FROM suppliers
    WHERE is_active = 1
), happenings AS (
    SELECT supplier_id, actual_delivery AS happened_on, 1 AS completed, actual_delivery - expected_delivery AS delay
    FROM purchase_orders WHERE status IN ('Delivered', 'Delayed')
    UNION ALL BY NAME
    SELECT supplier_id, inspection_date AS happened_on, rate FROM {{traced_inspections}}
    UNION ALL BY NAME
    SELECT supplier_id, received_date AS happened_on,
           least(greatest(100 * received_quantity / quantity, 0), 100) AS filled
    FROM (SELECT DISTINCT * FROM goods_receipts) JOIN purchase_orders USING (po_id)
    WHERE quantity != 0 AND received_quantity IS NOT NULL
    UNION ALL BY NAME
    SELECT supplier_id, comm_date AS happened_on, response_time_hours::DECIMAL(28, 8) AS waited
    FROM (SELECT DISTINCT * FROM communications) WHERE resolved = 'Yes'
), hundredths AS (
    SELECT g.supplier_id, month_end, count(*) FILTER (delay > 0) AS breaches,
           coalesce(round_even(10000 * count(*) FILTER (delay <= 0) / nullif(count(completed), 0), 0), 5000) AS on_time,
           coalesce(round_even((100 * sum(rate))::DOUBLE / count(rate), 0), 500) AS defects,
           coalesce(round_even(round(100 * favg(filled), 9), 0), 9000) AS fulfilled,
           coalesce(round_even((100 * sum(waited))::DOUBLE / count(waited), 0), 2400) AS response
    FROM grid g LEFT JOIN happenings h ON h.supplier_id = g.supplier_id AND happened_on <= month_end
    GROUP BY g.supplier_id, month_end
), scored AS (
    SELECT supplier_id, month_end,
           round_even(least(greatest(100000 - 3 * on_time - 3 * (10000 - 5 * defects) - greatest(0, 20000 - response)
                                     - 2 * fulfilled, 0), 100000) / 10, 0) / 100 AS risk_score,
           CASE WHEN on_time < 7000 OR defects > 1000 OR breaches > 5 THEN 'High'
                WHEN on_time > 9000 AND defects < 300 AND breaches <= 1 THEN 'Low'
                ELSE 'Medium' END AS risk_label
    FROM hundredths
)
SELECT *, lag(risk_label) OVER (PARTITION BY supplier_id ORDER BY month_end) AS previous_label FROM scored
