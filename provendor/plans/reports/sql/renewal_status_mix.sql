SELECT renewal_status, count(*) AS contract_count,
       coalesce(sum(value_inr::DECIMAL(28, 6)), 0)::DOUBLE AS total_value_inr
FROM contracts
WHERE renewal_status IS NOT NULL
GROUP BY renewal_status
