-- Each order in its latest state, with the change that it comes from.
SELECT *
FROM (SELECT * FROM purchase_orders UNION ALL BY NAME SELECT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
