WITH spending AS (
    SELECT supplier_id, sum(coalesce(total_value, 0)::DECIMAL(28, 6))::DOUBLE AS booked
    FROM purchase_orders
    GROUP BY supplier_id
)
SELECT supplier_id, name, on_time_rate, avg_defect_rate, risk_label,
       CASE WHEN on_time_rate >= 85 THEN CASE WHEN avg_defect_rate <= 5 THEN 'Champions' ELSE 'Quality Risk' END
            ELSE CASE WHEN avg_defect_rate <= 5 THEN 'Delivery Risk' ELSE 'Critical' END END AS quadrant,
       coalesce(booked, 100000) AS spend, CASE WHEN spend >= 0 THEN sqrt(spend) / 80 END AS bubble_size
FROM {{supplier_risk_scores}} LEFT JOIN spending USING (supplier_id)
