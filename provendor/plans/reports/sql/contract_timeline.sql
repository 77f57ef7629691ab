SELECT contract_id, row_number() OVER (ORDER BY end_date, contract_id) AS place, supplier_id, name, start_date,
       end_date, renewal_status, (end_date - DATE '2026-04-09')::INTEGER AS days_to_expiry,
       days_to_expiry BETWEEN 1 AND 30 AS expiring_soon
FROM contracts LEFT JOIN suppliers USING (supplier_id)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
