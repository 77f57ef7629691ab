WITH variances AS (
    SELECT supplier_id, name, unit_price > baseline_price_index AS is_above,
           100 * (unit_price - baseline_price_index) / baseline_price_index AS variance
    FROM purchase_orders JOIN suppliers USING (supplier_id)
    WHERE unit_price IS NOT NULL AND baseline_price_index != 0
)
SELECT supplier_id, name, count(*) AS order_count, count(*) FILTER (is_above) AS orders_above_baseline,
       CASE WHEN abs(avg(variance)) < 1e-9 THEN 0 ELSE avg(variance) END AS avg_cost_variance_pct,
       max(variance) AS max_cost_variance_pct
FROM variances
GROUP BY supplier_id, name
