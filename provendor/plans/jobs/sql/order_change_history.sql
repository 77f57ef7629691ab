WITH states AS (
    SELECT *
    FROM (SELECT * FROM purchase_orders UNION ALL BY NAME SELECT * FROM order_updates)
    QUALIFY row_number() OVER (PARTITION BY po_id, changed_at ORDER BY update_id DESC) = 1
), compared AS (
    SELECT *, CASE WHEN row_number() OVER so_far > 1 THEN concat_ws(',',
        CASE WHEN actual_delivery IS DISTINCT FROM lag(actual_delivery) OVER so_far THEN 'actual_delivery' END,
        CASE WHEN category IS DISTINCT FROM lag(category) OVER so_far THEN 'category' END,
        CASE WHEN expected_delivery IS DISTINCT FROM lag(expected_delivery) OVER so_far THEN 'expected_delivery' END,
        CASE WHEN material_name IS DISTINCT FROM lag(material_name) OVER so_far THEN 'material_name' END,
        CASE WHEN order_date IS DISTINCT FROM lag(order_date) OVER so_far THEN 'order_date' END,
        CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER so_far THEN 'quantity' END,
        CASE WHEN status IS DISTINCT FROM lag(status) OVER so_far THEN 'status' END,
        CASE WHEN supplier_id IS DISTINCT FROM lag(supplier_id) OVER so_far THEN 'supplier_id' END,
        CASE WHEN total_value IS DISTINCT FROM lag(total_value) OVER so_far THEN 'total_value' END,
        CASE WHEN unit IS DISTINCT FROM lag(unit) OVER so_far THEN 'unit' END,
        CASE WHEN unit_price IS DISTINCT FROM lag(unit_price) OVER so_far THEN 'unit_price' END
    ) END AS changed_columns
    FROM states
    WINDOW so_far AS (PARTITION BY po_id ORDER BY changed_at NULLS FIRST)
)
SELECT po_id, (row_number() OVER so_far)::INTEGER AS version, * EXCLUDE (po_id, update_id, changed_at, changed_columns),
       update_id, changed_at AS valid_from, lead(changed_at) OVER so_far AS valid_to, changed_columns
FROM compared
WHERE changed_columns IS DISTINCT FROM ''
WINDOW so_far AS (PARTITION BY po_id ORDER BY changed_at NULLS FIRST)
