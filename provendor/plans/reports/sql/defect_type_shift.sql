WITH shares AS (
    SELECT category, quarter_start, defect_type, count(*) AS inspection_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY category, quarter_start) AS share_pct
    FROM (SELECT *, date_trunc('quarter', inspection_date)::DATE AS quarter_start FROM {{traced_inspections}})
    WHERE category IS NOT NULL AND inspection_date IS NOT NULL AND defect_type IS NOT NULL
    GROUP BY category, quarter_start, defect_type
)
SELECT *,
       (SELECT sum(CASE WHEN p.defect_type = s.defect_type THEN p.share_pct ELSE 0 END)
        FROM shares p
        WHERE p.category = s.category AND p.quarter_start = s.quarter_start - INTERVAL 3 MONTH) AS previous_share_pct
FROM shares s
