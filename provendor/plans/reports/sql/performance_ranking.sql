WITH scored AS (
    SELECT *, round_even((10 * (0.3 * on_time_rate::DECIMAL(24, 2)
                                + 0.3 * (100 - avg_defect_rate::DECIMAL(24, 2))
                                + 0.4 * (100 - risk_score::DECIMAL(24, 2))))::DOUBLE, 0) / 10 AS performance_score
    FROM {{supplier_risk_scores}}
)
SELECT supplier_id, row_number() OVER (ORDER BY performance_score, supplier_id) AS place, name, risk_label,
       performance_score
FROM scored
