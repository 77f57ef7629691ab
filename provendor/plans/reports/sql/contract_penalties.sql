WITH checked AS (
    SELECT s.*, actual_delivery, coalesce(total_value, 0) AS booked, s.lead_time - sla_lead_time_days AS excess
    FROM {{contract_sla_compliance}} s JOIN purchase_orders USING (po_id) JOIN contracts USING (contract_id)
)
SELECT contract_id, date_trunc('quarter', actual_delivery)::DATE AS quarter_start, supplier_id,
       count(*) AS order_count, fsum(booked) AS order_value,
       count(*) FILTER (lead_time_breach) AS late_orders,
       coalesce(sum(excess) FILTER (lead_time_breach), 0)::BIGINT AS excess_days,
       coalesce(fsum(0.02 * excess * booked) FILTER (lead_time_breach), 0) AS delay_penalty,
       count(*) FILTER (defect_breach) AS defective_orders,
       coalesce(fsum(0.05 * booked) FILTER (defect_breach), 0) AS defect_penalty
FROM checked
GROUP BY ALL
