WITH records AS (
    SELECT line_id, map_from_entries(list((name, {'t': as_text, 'd': as_date, 'n': as_double}))) AS f,
           count(*) FILTER (is_unreadable)::INTEGER AS unreadable_fields
    FROM {{export_fields}}
    WHERE table_name = 'purchase_orders'
    GROUP BY line_id
)
SELECT line_id, f['po_id'].t AS po_id, f['supplier_id'].t AS supplier_id, f['material_name'].t AS material_name,
       f['category'].t AS category, f['quantity'].n AS quantity,
       CASE WHEN map_contains(f, 'unit') THEN f['unit'].t ELSE 'units' END AS unit,
       f['unit_price'].n AS unit_price, f['total_value'].n AS total_value, f['order_date'].d AS order_date,
       f['expected_delivery'].d AS expected_delivery, f['actual_delivery'].d AS actual_delivery,
       f['status'].t AS status, (actual_delivery - expected_delivery)::INTEGER AS delay_days, unreadable_fields
FROM records
