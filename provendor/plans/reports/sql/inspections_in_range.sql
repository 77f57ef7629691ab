-- The inspections whose order lies in the default reporting range.
SELECT * FROM {{traced_inspections}} WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2026-03-31'
