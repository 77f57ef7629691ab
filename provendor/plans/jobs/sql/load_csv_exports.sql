SELECT table_name, outcome, count(*) AS record_count, min(line_id) AS first_line_id
FROM {{export_outcomes}}
GROUP BY table_name, outcome
