SELECT status, count(*) AS order_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {{orders_in_range}}
WHERE status IS NOT NULL
GROUP BY status
