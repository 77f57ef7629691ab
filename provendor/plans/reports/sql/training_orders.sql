-- The orders that models learn from.
SELECT *, actual_delivery - order_date AS lead_time
FROM purchase_orders
WHERE status IN ('Delivered', 'Delayed') AND actual_delivery > order_date
