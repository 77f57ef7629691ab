WITH feed AS (SELECT * FROM order_updates)
SELECT DATE '2026-04-30' AS run_day, supplier_id, false AS is_current, * EXCLUDE (supplier_id)
FROM (
    WITH order_updates AS (SELECT * FROM feed WHERE epoch_us(changed_at) < epoch_us(TIMESTAMP '2026-05-01'))
    SELECT * FROM {{scores_after_updates}}
)
UNION ALL
SELECT DATE '2026-05-31', supplier_id, true, * EXCLUDE (supplier_id)
FROM (
    WITH order_updates AS (SELECT * FROM feed WHERE epoch_us(changed_at) < epoch_us(TIMESTAMP '2026-06-01'))
    SELECT * FROM {{scores_after_updates}}
)
