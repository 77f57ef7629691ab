SELECT DISTINCT inspection_id, defect_rate_pct, inspection_result,
       CASE WHEN defect_rate_pct > 10 THEN 'Fail' WHEN defect_rate_pct > 5 THEN 'Conditional' ELSE 'Pass' END
           AS computed_result,
       defect_type, CASE WHEN defect_rate_pct > 2 THEN defect_type END AS computed_defect_type
FROM quality_inspections
WHERE defect_rate_pct IS NOT NULL
  AND (inspection_result IS DISTINCT FROM computed_result OR (defect_type IS NOT NULL AND defect_rate_pct <= 2))
