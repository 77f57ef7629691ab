SELECT channel, count(*) AS contact_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(response_time_hours) FILTER (resolved = 'Yes') AS avg_response_hours
FROM {{contacts_in_range}}
WHERE channel IS NOT NULL
GROUP BY channel
