-- The contacts of the default reporting range, each once.
SELECT DISTINCT * FROM communications WHERE comm_date BETWEEN DATE '2023-01-01' AND DATE '2026-03-31'
