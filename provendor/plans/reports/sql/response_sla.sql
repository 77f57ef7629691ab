SELECT count(*) AS resolved_count, count(*) FILTER (response_time_hours <= 24) AS within_sla,
       coalesce(round_even(1000 * within_sla / nullif(resolved_count, 0), 0) / 10, 0) AS sla_pct,
       round(sla_pct - 90, 1) AS gap_to_target,
       CASE WHEN sla_pct < 60 THEN 'red' WHEN sla_pct < 80 THEN 'amber' ELSE 'green' END AS band
FROM {{contacts_in_range}}
WHERE resolved = 'Yes'
