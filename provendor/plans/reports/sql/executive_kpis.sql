WITH completed AS (
    SELECT * FROM {{orders_in_range}} WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL
)
SELECT (SELECT count(*) FROM suppliers WHERE is_active = 1) AS active_suppliers,
       (SELECT coalesce(round_even(1000 * count(*) FILTER (actual_delivery <= expected_delivery)
                                   / nullif(count(*), 0), 0) / 10, 0)
        FROM completed) AS on_time_pct,
       (SELECT coalesce(round_even(10 * sum(actual_delivery - order_date) / count(*), 0) / 10, 0)
        FROM completed) AS avg_lead_time,
       (SELECT coalesce(round_even((10 * sum(defect_rate_pct::DECIMAL(28, 8)))::DOUBLE
                                   / count(defect_rate_pct), 0) / 10, 0)
        FROM (SELECT DISTINCT * FROM quality_inspections)) AS avg_defect_rate,
       (SELECT count(*) FROM {{orders_in_range}} WHERE status = 'Pending') AS open_orders,
       (SELECT count(*) FROM contracts WHERE end_date BETWEEN DATE '2026-04-09' AND DATE '2026-05-09')
           AS expiring_contracts
