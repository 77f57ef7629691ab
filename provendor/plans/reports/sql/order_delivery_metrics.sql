SELECT po_id, supplier_id, name AS supplier_name, country,
       (actual_delivery - order_date)::INTEGER AS lead_time,
       (expected_delivery - order_date)::INTEGER AS expected_lead_time,
       (actual_delivery - expected_delivery)::INTEGER AS delay_days,
       (delay_days <= 0) IS TRUE AS on_time,
       (delay_days > 0) IS TRUE AS sla_breach
FROM purchase_orders LEFT JOIN suppliers USING (supplier_id)
