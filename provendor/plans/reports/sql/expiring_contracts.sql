SELECT contract_id, name, value_inr, end_date, sla_lead_time_days, renewal_status,
       (end_date - DATE '2026-04-09')::INTEGER AS days_left, days_left <= 30 AS is_urgent
FROM contracts LEFT JOIN suppliers USING (supplier_id)
WHERE end_date BETWEEN DATE '2026-04-09' AND DATE '2026-07-08'
