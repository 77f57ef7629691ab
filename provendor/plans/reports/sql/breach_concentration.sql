WITH counts AS (
    SELECT supplier_id, count(*) AS breach_count
    FROM purchase_orders
    WHERE supplier_id IS NOT NULL AND actual_delivery > expected_delivery
    GROUP BY supplier_id
)
SELECT supplier_id, row_number() OVER worst_first AS place, breach_count,
       100 * breach_count / sum(breach_count) OVER () AS share_pct,
       100 * sum(breach_count) OVER worst_first / sum(breach_count) OVER () AS cumulative_share_pct
FROM counts
WINDOW worst_first AS (ORDER BY breach_count DESC, supplier_id)
