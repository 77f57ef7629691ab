WITH delivery AS (
    SELECT supplier_id,
           round_even(10000 * count(*) FILTER (actual_delivery <= expected_delivery) / count(*), 0) / 100 AS on_time,
           count(*) FILTER (actual_delivery > expected_delivery) AS breaches,
           avg(actual_delivery - order_date) AS lead_time,
           coalesce(stddev_samp(actual_delivery - order_date), 0) AS deviation
    FROM purchase_orders
    WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL
    GROUP BY supplier_id
), quality AS (
    SELECT supplier_id, round_even((100 * sum(rate))::DOUBLE / count(rate), 0) / 100 AS defects
    FROM {{traced_inspections}}
    GROUP BY supplier_id
), fulfilment AS (
    SELECT supplier_id,
           round_even(round(100 * favg(least(greatest(100 * received_quantity / quantity, 0), 100)), 9), 0) / 100
               AS fulfilled
    FROM (SELECT DISTINCT * FROM goods_receipts) JOIN purchase_orders USING (po_id)
    WHERE quantity != 0 AND received_quantity IS NOT NULL
    GROUP BY supplier_id
), response AS (
    SELECT supplier_id,
           round_even((100 * sum(response_time_hours::DECIMAL(28, 8)))::DOUBLE / count(response_time_hours), 0) / 100
               AS waited
    FROM (SELECT DISTINCT * FROM communications)
    WHERE resolved = 'Yes'
    GROUP BY supplier_id
)
SELECT supplier_id, coalesce(on_time, 50) AS on_time_rate, coalesce(defects, 5) AS avg_defect_rate,
       coalesce(lead_time, 15) AS avg_lead_time_days, coalesce(deviation, 5) AS lead_time_variance,
       coalesce(waited, 24) AS response_time_avg_hours, coalesce(breaches, 0) AS sla_breach_count,
       coalesce(fulfilled, 90) AS po_fulfillment_rate,
       (EXISTS (SELECT 1 FROM contracts c WHERE c.supplier_id = s.supplier_id AND renewal_status = 'Active'))::INTEGER
           AS contract_compliance
FROM suppliers s
LEFT JOIN delivery USING (supplier_id)
LEFT JOIN quality USING (supplier_id)
LEFT JOIN fulfilment USING (supplier_id)
LEFT JOIN response USING (supplier_id)
WHERE is_active = 1
