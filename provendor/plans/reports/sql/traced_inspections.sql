-- Each inspection once, with its receipt and order, and its defect rate as a decimal.
SELECT *, defect_rate_pct::DECIMAL(28, 8) AS rate
FROM (SELECT DISTINCT * FROM quality_inspections)
JOIN (SELECT DISTINCT * FROM goods_receipts) USING (receipt_id)
JOIN purchase_orders USING (po_id)
