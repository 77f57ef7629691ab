WITH priced AS (
    SELECT o.category, date_trunc('month', order_date)::DATE AS month,
           100 * (unit_price - baseline_price_index) / baseline_price_index AS variance
    FROM purchase_orders o JOIN suppliers USING (supplier_id)
    WHERE unit_price IS NOT NULL AND baseline_price_index != 0 AND o.category IS NOT NULL AND order_date IS NOT NULL
), months AS (
    SELECT category, month, count(*) AS order_count,
           100 * count(*) FILTER (variance > 0) / count(*) AS above_baseline_pct,
           avg(variance) AS avg_cost_variance_pct
    FROM priced
    GROUP BY category, month
)
SELECT m.*, m.avg_cost_variance_pct - earlier.avg_cost_variance_pct AS change_on_year
FROM months m LEFT JOIN months earlier ON earlier.category = m.category AND earlier.month = m.month - INTERVAL 1 YEAR
