WITH lead_times AS (
    SELECT supplier_id,
           round_even(10 * sum(actual_delivery - order_date) / count(actual_delivery - order_date), 0) / 10 AS mean
    FROM purchase_orders
    GROUP BY supplier_id
)
SELECT supplier_id, s.name, s.category, country, on_time_rate, avg_defect_rate, coalesce(mean, 0) AS avg_lead_time,
       risk_score, risk_label
FROM {{supplier_risk_scores}} JOIN suppliers s USING (supplier_id) LEFT JOIN lead_times USING (supplier_id)
