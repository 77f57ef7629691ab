WITH received AS (
    SELECT po_id, count(*) AS receipt_count, sum(received_quantity::DECIMAL(28, 8))::DOUBLE AS received_quantity,
           max(received_date) AS last_received_date
    FROM (SELECT DISTINCT * FROM goods_receipts)
    GROUP BY po_id
)
SELECT po_id, supplier_id, quantity AS ordered_quantity, receipt_count, received_quantity, last_received_date,
       100 * received_quantity / nullif(quantity, 0) AS fulfillment_pct,
       (received_quantity < quantity) IS TRUE AS is_short
FROM purchase_orders JOIN received USING (po_id)
