-- The orders of the default reporting range.
SELECT * FROM purchase_orders WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2026-03-31'
