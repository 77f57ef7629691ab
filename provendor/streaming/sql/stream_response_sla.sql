SELECT date_trunc('week', comm_date)::DATE AS week_start, channel, count(*) AS contact_count,
       count(*) FILTER (resolved = 'Yes') AS resolved_count,
       count(*) FILTER (resolved = 'Yes' AND response_time_hours <= 24) AS within_sla,
       coalesce(round_even(1000 * within_sla / nullif(resolved_count, 0), 0) / 10, 0) AS sla_pct
FROM (SELECT DISTINCT * FROM communications)
WHERE comm_date IS NOT NULL AND channel IS NOT NULL
GROUP BY week_start, channel
