WITH training AS {{training_orders}}, history AS (
    SELECT supplier_id, avg(lead_time) AS historical_avg_lead_time,
           100 * count(*) FILTER (status = 'Delayed') / count(*) AS historical_delay_rate
    FROM training
    GROUP BY supplier_id
)
SELECT po_id, supplier_id, category, quantity, unit_price, month(order_date)::INTEGER AS order_month,
       quarter(order_date)::INTEGER AS order_quarter, (expected_delivery - order_date)::INTEGER AS expected_lead_time,
       historical_avg_lead_time, historical_delay_rate, lead_time::INTEGER AS lead_time
FROM training LEFT JOIN history USING (supplier_id)
