WITH training AS {{training_orders}}, known AS (
    SELECT DISTINCT supplier_id, actual_delivery, count(*) OVER so_far AS orders, avg(lead_time) OVER so_far AS mean,
           100 * count(*) FILTER (status = 'Delayed') OVER so_far / count(*) OVER so_far AS delay_rate
    FROM training
    WINDOW so_far AS (PARTITION BY supplier_id ORDER BY actual_delivery)
)
SELECT t.po_id, t.supplier_id, t.order_date, coalesce(k.orders, 0) AS prior_orders, k.mean AS prior_avg_lead_time,
       k.delay_rate AS prior_delay_rate, t.lead_time::INTEGER AS lead_time
FROM training t ASOF LEFT JOIN known k ON k.supplier_id = t.supplier_id AND t.order_date > k.actual_delivery
