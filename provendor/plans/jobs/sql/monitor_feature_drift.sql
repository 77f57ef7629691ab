WITH dated AS (
    SELECT order_date AS day, unnest(['quantity', 'unit_price', 'expected_lead_time', 'lead_time']) AS feature,
           unnest([quantity, unit_price, expected_delivery - order_date, lead_time]) AS value
    FROM {{training_orders}}
    UNION ALL
    SELECT received_date,
           unnest(['defect_rate_pct', 'fulfillment_ratio', 'delivery_delay_days', 'unit_price_vs_baseline']),
           unnest([defect_rate_pct, fulfillment_ratio, delivery_delay_days, unit_price_vs_baseline])
    FROM {{receipt_anomaly_features}}
), baselines AS (
    SELECT feature, count(*) AS baseline_count, list(value ORDER BY value) AS sorted
    FROM dated WHERE day < DATE '2025-07-01' AND value IS NOT NULL GROUP BY feature
), deciles AS (
    SELECT feature, baseline_count, [sorted[(k * baseline_count + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM baselines
), binned AS (
    SELECT feature, baseline_count, if(day >= DATE '2025-07-01', date_trunc('month', day)::DATE, NULL) AS month,
           len([edge FOR edge IN edges IF edge < value]) AS bin, count(*) AS n
    FROM dated JOIN deciles USING (feature) WHERE day IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT m.*, (coalesce(p.n, 0) + 0.5) / (value_count + 5) AS now,
           (coalesce(q.n, 0) + 0.5) / (m.baseline_count + 5) AS before
    FROM (SELECT feature, month, baseline_count, sum(n)::BIGINT AS value_count
          FROM binned WHERE month IS NOT NULL GROUP BY ALL) m
    CROSS JOIN range(10) bins(bin)
    LEFT JOIN binned p ON p.feature = m.feature AND p.bin = bins.bin AND p.month = m.month
    LEFT JOIN binned q ON q.feature = m.feature AND q.bin = bins.bin AND q.month IS NULL
)
SELECT feature, month, baseline_count, value_count, sum((now - before) * ln(now / before)) AS psi, psi > 0.2 AS is_drifted
FROM shares
GROUP BY feature, month, baseline_count, value_count
